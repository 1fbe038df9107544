"""Jobs compared with their equivalent SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from postmask.plans import jobs
from postmask.plans.equivalent_sql import EQUIVALENT_SQL

SECRET = "k"

JOBS = {
    "clean_page_urls": jobs.clean_page_urls_job,
    "clean_url": jobs.clean_url_job,
    "pseudonymize_customer_names": jobs.pseudonymize_customer_names_job,
    "pseudonymize_author": jobs.pseudonymize_author_job,
    "dictionary_name_conflicts": jobs.dictionary_name_conflicts_job,
    "scan_pseudonym_map": jobs.scan_pseudonym_map_job,
    "limit_tweets": jobs.limit_tweets_job,
    "select_field_groups": jobs.select_field_groups_job,
    "fill_defaults": jobs.fill_defaults_job,
    "merge_entities": jobs.merge_entities_job,
    "redact_email": jobs.redact_email_job,
    "redact_mention": jobs.redact_mention_job,
}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_job_matches_sql(spark, data_dir, name, scale):
    tables = os.path.join(data_dir, scale)
    fn = JOBS[name]
    kwargs = {"secret": SECRET} if "secret" in fn.__code__.co_varnames else {}
    got = fn(spark, tables, **kwargs).collect()
    con = duckdb.connect()
    for f in os.listdir(tables):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables, f)}')")
    want = con.execute(EQUIVALENT_SQL[name]).fetchall()
    assert _rows([tuple(r) for r in got]) == _rows(want)
