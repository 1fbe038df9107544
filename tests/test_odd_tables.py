"""Laws checked on the odd tables: nulls, repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from postmask.operators.pseudonyms import names_array
from postmask.plans import files, jobs

SECRET = "k"


@pytest.fixture(scope="module")
def odd(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def test_anonymize_keeps_rows_and_leaves_no_names(spark, odd):
    tweets = jobs.table(spark, odd, "tweets")
    out = jobs.anonymize_tweets_job(spark, odd, SECRET)
    rows = out.collect()
    assert len(rows) == tweets.count()
    assert all(r.user_name == r.user_screen_name for r in rows)
    names = {n for r in tweets.select(names_array(tweets.schema).alias("n")).collect() for n in r.n}
    released = {str(v) for r in rows for v in [r.user_name, r.rt_user_name, r.qt_user_name, *(r.mention_names or [])]}
    assert not (names & released)


def test_released_pseudonyms_are_in_the_dictionary(spark, odd):
    assert jobs.pseudonym_coverage_check_job(spark, odd, SECRET).count() == 0


def test_line_counts_add_up(spark, odd):
    c = files.count_processed_job(spark, odd).first()
    assert c.posts + c.blank + c.rejected == c.lines
    assert files.reject_unreadable_lines_job(spark, odd).count() == c.rejected


def test_document_findings_obey_offset_law(spark, odd):
    docs = {r.doc_id: r.text for r in jobs.table(spark, odd, "documents").collect()}
    rows = jobs.detect_pii_documents_job(spark, odd).collect()
    for r in rows:
        assert docs[r.doc_id][r.start:r.end] == r.value


def test_redacted_documents_flag_changes(spark, odd):
    for r in jobs.redact_documents_job(spark, odd).collect():
        assert (r.changed is None) == (r.text is None)


def test_dictionary_merge_is_idempotent(spark, odd):
    merged = jobs.update_pseudonym_dictionary_job(spark, odd, SECRET)
    stored = jobs.table(spark, odd, "pseudonym_dict").select("pseudonym", "name", "screen_name").distinct()
    kept = merged.filter(F.col("source") == "stored").drop("source")
    assert kept.exceptAll(stored).count() == 0 and stored.exceptAll(kept).count() == 0
