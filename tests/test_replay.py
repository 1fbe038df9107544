"""Daily replays: days without posts count, and days are UTC days."""

import datetime as dt

from pyspark.sql import functions as F

from postmask.plans.files import replay_runs_dictionary_job


def test_days_without_posts_and_time_zone(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{tables}/tweets.parquet").limit(0).write.parquet(str(tmp_path / "tweets.parquet"))
    spark.read.parquet(f"{tables}/pseudonym_dict.parquet").limit(0).write.parquet(str(tmp_path / "pseudonym_dict.parquet"))
    at = lambda day, hour: int(dt.datetime(2026, 9, day, hour, tzinfo=dt.timezone.utc).timestamp())
    # Names and lines are made up for the test.
    lines = [("a", 1, '{"id": 1, "user": {"name": "Ann", "screen_name": "ann"}}', at(1, 23)),
             ("b", 1, "junk", at(2, 1)),
             ("c", 1, '{"id": 2, "user": {"name": "Ann", "screen_name": "ann"}}', at(3, 0)),
             ("c", 2, '{"id": 3, "user": {"name": "Bob", "screen_name": "bob"}}', at(3, 0))]
    df = spark.createDataFrame(lines, "file_path string, line_no long, line string, s long")
    df = df.select("file_path", "line_no", "line", F.timestamp_seconds("s").alias("received_at"))
    df.write.parquet(str(tmp_path / "tweet_lines.parquet"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        found = [(r.run_day.day, *r[1:]) for r in replay_runs_dictionary_job(spark, str(tmp_path), "k").orderBy("run_day").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [(1, 1, 1, 1), (2, 0, 0, 1), (3, 2, 1, 2)]
