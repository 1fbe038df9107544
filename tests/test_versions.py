import random

from postmask.plans.versions import dictionary_versions_report_job, version_entries, version_report


def plain(rows):
    out, before = {}, set()
    for v in sorted({r[0] for r in rows}):
        own = [r[1:] for r in rows if r[0] == v]
        out[v] = (len(own), len(set(own)), len(set(own) - before), len(before - set(own)))
        before = set(own)
    return out


def test_report_matches_brute_force(spark):
    rng = random.Random(1)
    rows = [(v, rng.randrange(4), rng.choice("ab"), rng.choice([None, "x", "y"])) for v in (2, 3, 7, 8, 20) for _ in range(14)]
    df = spark.createDataFrame(rows, "version long, pseudonym long, name string, screen_name string")
    assert {r.version: tuple(r[1:]) for r in version_report(version_entries(df)).collect()} == plain(rows)
    assert version_report(version_entries(df.limit(0))).collect() == []


def test_stored_versions(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/dictionary_versions.parquet")
            .select("version", "pseudonym", "name", "screen_name").collect()]
    report = dictionary_versions_report_job(spark, tables)
    assert {r.version: tuple(r[1:]) for r in report.collect()} == plain(rows)
