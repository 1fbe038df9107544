"""Whole jobs over a few posts, which are made up for the test."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from postmask.plans import files, jobs

_URLS = "array<struct<url:string,expanded_url:string>>"
_PEOPLE = "array<struct<id:bigint,id_str:string,name:string,screen_name:string>>"
_POST = (
    "id bigint, id_str string, text string, lang string, in_reply_to_status_id bigint, in_reply_to_user_id bigint, "
    "quoted_status_id bigint, retweet_count bigint, favorite_count bigint, extended_tweet struct<full_text:string>, "
    "user struct<id:bigint,id_str:string,name:string,screen_name:string,location:string>, "
    f"entities struct<urls:{_URLS},user_mentions:{_PEOPLE}>"
)
_INNER = "struct<" + _POST.replace(" bigint", ":bigint").replace(" string", ":string").replace(" struct<", ":struct<") + ">"
SCHEMA = f"{_POST}, retweeted_status {_INNER}, quoted_status {_INNER}"

ADA = {"id": 1, "id_str": "1", "name": "Ada Example", "screen_name": "ada", "location": "Rome"}
BOB = {"id": 2, "id_str": "2", "name": "Bob", "screen_name": "bob", "location": None}
CY = {"id": 3, "id_str": "3", "name": " Cy ", "screen_name": "cy", "location": None}
LINK = {"url": "https://t.example/a", "expanded_url": "https://site.example/b?c=d"}
POSTS = [
    {"id": 10, "id_str": "10", "lang": "en", "user": ADA, "text": "thanks Bob! Bobby, @Bob in Rome https://t.example/a",
     "extended_tweet": {"full_text": "see https://t.example/a or ada@example.com"},
     "entities": {"urls": [LINK], "user_mentions": [BOB]}},
    {"id": 11, "lang": "en", "user": BOB, "text": "card 4111 1111 1111 1111 call 555-123-4567",
     "in_reply_to_status_id": 10, "in_reply_to_user_id": 1, "quoted_status_id": 10,
     "entities": {"urls": None, "user_mentions": [ADA, BOB]}, "quoted_status": {"id": 10, "text": "by @ada", "user": ADA}},
    {"id": 12, "lang": "it", "user": BOB, "text": "RT", "retweeted_status": {"id": 10, "text": "x", "user": ADA}},
    {"id": None, "lang": None, "user": None, "text": None},
    {"id": 13, "lang": "it", "user": CY, "text": "Cy on April 7, 2020 mail A@B.example", "entities": {"urls": [], "user_mentions": []}},
]
LINES = [json.dumps(p) for p in POSTS] + [json.dumps(POSTS[0] | {"retweet_count": 5}), "", "{broken", "{'id': 11, 'text': None}"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    text = spark.createDataFrame([(json.dumps(p),) for p in POSTS], "line string")
    text.select(F.from_json("line", SCHEMA).alias("p")).select("p.*").write.parquet(f"{folder}/tweets.parquet")
    write("gazetteer", [("Rome",), ("York",)], "name string")
    write("pseudonym_dict", [(77, "Bob", "bob"), (88, "Bob", "old"), (99, "X", None), (99, "Y", None)],
          "pseudonym bigint, name string, screen_name string")
    write("recognizers", [("TICKET", "call", "call", False, 0.5, True), ("MENTION", "card", "CARD", True, 0.5, True)],
          "entity_type string, pattern_name string, regex string, ignore_case boolean, score double, enabled boolean")
    write("conversations", [(1, 0, "user", "I'm ada@example.com"), (1, 1, "assistant", None)],
          "conv_id long, turn int, role string, text string")
    at = datetime.datetime(2026, 9, 1)
    write("tweet_lines", [("a.ndjson", i, line, at) for i, line in enumerate(LINES)],
          "file_path string, line_no bigint, line string, received_at timestamp")
    return folder


def _by_id(df):
    return {r["id"]: r for r in df.collect()}


def _pseudonym(spark, name, secret="k"):
    from postmask.functions.hashing import pseudonym_hash

    return spark.range(1).select(pseudonym_hash(F.lit(name), secret)).first()[0]


def test_findings(spark, tables):
    found = {(r.id, r.entity_type, r.value) for r in jobs.filter_findings_job(spark, tables).collect()}
    assert {(11, "MENTION", "card"), (11, "CREDIT_CARD", "4111 1111 1111 1111"), (10, "LOCATION", "Rome")} <= found
    assert not any(kind == "TICKET" for _, kind, _ in found)
    model = {(r.id, r.entity_type, r.value) for r in jobs.detect_with_model_job(spark, tables).collect()}
    assert model == {(10, "LOCATION", "Rome"), (13, "DATE_TIME", "April 7, 2020")}


def test_policies(spark, tables):
    custom = _by_id(jobs.redact_custom_policy_job(spark, tables))
    assert custom[11].text == "card <CREDIT_CARD:1111> call 555-123-4567"
    assert custom[13].text == "Cy on <DATE_TIME> mail <EMAIL_ADDRESS:b.example>"
    hashed = _by_id(jobs.hash_entities_in_text_job(spark, tables, "k"))
    assert f"<MENTION:{_pseudonym(spark, 'Bob')}> in <LOCATION>" in hashed[10].text
    turns = {r.turn: r.text for r in jobs.redact_conversations_job(spark, tables).collect()}
    assert turns == {0: "I'm <EMAIL_ADDRESS>", 1: None}


def test_reports(spark, tables):
    assert {(r.lang, r.names) for r in jobs.approx_distinct_names_job(spark, tables).collect()} == {("en", 2.0), ("it", 2.0), (None, 1.0)}
    links = jobs.expand_and_clean_links_job(spark, tables).collect()
    assert [(r.id, r.level, r.url) for r in links] == [(10, "", LINK["url"])]
    ada = _pseudonym(spark, "Ada Example")
    edges = {(r.src, r.dst): r.mentions for r in jobs.pseudonymous_mention_edges_job(spark, tables, "k").collect()}
    assert edges == {(ada, 77): 1, (77, ada): 1, (77, 77): 1}
    assert [(r.pseudonym, r.names) for r in jobs.pseudonym_collisions_job(spark, tables, "k").collect()] == [(99, ["X", "Y"])]
    audit = {(r.id, r.name) for r in jobs.residual_name_audit_job(spark, tables, "k").collect()}
    assert audit == {(10, "Bob")}
    names = {(r.id, r.name) for r in jobs.reidentify_authors_job(spark, tables, "k").collect()}
    assert names == {(10, "Ada Example"), (11, "Bob"), (12, "Bob"), (13, " Cy ")}


def test_latest_deliveries(spark, tables):
    rows = files.release_latest_posts_job(spark, tables, "k").collect()
    assert {(r.id, r.line_no, r.deliveries, r.retweet_count) for r in rows} == {
        (10, 5, 2, 5), (11, 8, 2, None), (12, 2, 1, None), (None, 3, 1, None), (13, 4, 1, None)}


def test_field_profile(spark, tables):
    rows = {(r.path, r.kind): r.lines for r in files.profile_line_fields_job(spark, tables).collect()}
    assert rows["id", "integer"] == 6 and rows["id", "null"] == 1
    assert rows["entities.user_mentions[].name", "string"] == 3
    assert rows["quoted_status.user.location", "string"] == 1
    assert rows["entities.urls", "array"] == 3 and rows["entities.urls", "null"] == 1
