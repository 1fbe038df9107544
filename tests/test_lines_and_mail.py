"""Lines that are hard to classify, e-mail addresses in extreme texts, and what a run writes."""

import json
import time

import pytest
from pyspark.sql import functions as F

from postmask.functions.text import redact_email
from postmask.plans import jobs

DEEP = {"id": 1, "quoted_status": {"quoted_status": {"retweeted_status": {"quoted_status": "text"}}}}
FINE = {"id": 1, "quoted_status": {"quoted_status": {"retweeted_status": {"quoted_status": None, "id": 2}}}}
# Lines made up for the test, with the kind each must get.
LINES = [
    ('{"id":1}', "json"),
    (' {"id":1} \r', "json"),
    ('{"id":1} trailing words', "unparseable"),
    ('{"id":1}{"id":2}', "unparseable"),
    ('{"id":1},{"id":2}', "unparseable"),
    ('{"id":1}],["#end"', "unparseable"),
    ("[1, 2]", "not_object"),
    ("null", "not_object"),
    ('"#end"', "not_object"),
    ("{'text': '\\ud83d\\ude00', 'ok': True}", "literal"),
    ("{'text': 'alone \\ud83d'}", "literal"),
    ('{"id":1,"id":2}', "json"),
    (json.dumps(DEEP), "embedded_not_object"),
    (repr(DEEP), "embedded_not_object"),
    (json.dumps(FINE), "json"),
    ('{"quoted_status": 5}', "embedded_not_object"),
    ("", "blank"),
]


def test_mail_in_extreme_texts(spark):
    hosts = "a." * 20_000 + "com"
    texts = ["x" * 200_000, f"to me@{hosts} now", "a@b.com,c@d.org", "a@b.comé@c.de x@y", "y" * 200_000 + "@host.example"]
    start = time.time()
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = [r.t for r in df.select("i", redact_email(F.col("text")).alias("t")).orderBy("i").collect()]
    assert found == [texts[0], "to <EMAIL_ADDRESS> now", "<EMAIL_ADDRESS>,<EMAIL_ADDRESS>", "<EMAIL_ADDRESS><EMAIL_ADDRESS> x@y",
                     "<EMAIL_ADDRESS>"]
    assert time.time() - start < 30


def test_run_writes_posts_and_dictionary(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    run = jobs.release_tweets(spark, tables, "k")
    posts, dictionary = run.posts, run.dictionary
    tweets = spark.read.parquet(f"{tables}/tweets.parquet")
    assert posts.count() == tweets.count() and set(posts.columns) == set(tweets.columns)
    issued = posts.select(F.col("user.name").alias("pseudonym")).dropna().distinct()
    assert issued.join(dictionary, "pseudonym", "left_anti").count() == 0
    names = jobs.reidentify_authors_job(spark, tables, "k").where("name is null").count()
    assert names == 0
