"""Physical plan checks: shuffles only where needed, Python in the post path
only for places, and column pruning down to the Parquet scan."""

import os

from postmask.plans import jobs
from postmask.plans.anonymize import anonymize_posts


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_without_dictionary_is_a_narrow_projection(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    tweets = jobs.table(spark, tables, "tweets")
    plan = _plan(anonymize_posts(tweets, "k", jobs.places(spark, tables)))
    assert "Exchange" not in plan
    # Python looks for places, of which the plan spells out none, and does nothing else.
    assert plan.count("EvalPython") == 1 and "EvalPython [replace(" in plan
    name = jobs.table(spark, tables, "gazetteer").where("length(name) > 6").first()["name"]
    assert name.strip().lower() not in plan.lower()


def test_flagship_with_dictionary_shuffles_only_for_the_lookup(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    tweets, stored = (jobs.table(spark, tables, name) for name in ("tweets", "pseudonym_dict"))
    plan = _plan(anonymize_posts(tweets, "k", jobs.places(spark, tables), stored))
    assert plan.count("EvalPython") == 1
    assert "Exchange" in plan


def test_author_job_reads_only_needed_columns(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    df = jobs.pseudonymize_author_job(spark, tables, "k")
    plan = df._jdf.queryExecution().executedPlan().toString()
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "text" not in read and "retweeted_status" not in read
    assert "user" in read


def test_finding_counts_pre_aggregate(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    plan = _plan(jobs.findings_by_type_job(spark, tables))
    assert "partial_sum" in plan or "partial_count" in plan
