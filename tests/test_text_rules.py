"""Golden cases for the redaction rules, links and pseudonyms."""

import pytest
from pyspark.sql import functions as F

from postmask.functions import text as T
from postmask.functions.hashing import pseudonym_hash
from postmask.functions.places import place_pattern
from postmask.functions.urls import clean_url

PLACES = place_pattern(["New York", "York", "Paris"])

# Made-up texts, addresses and card numbers for the test.
POLICY_CASES = [
    ("hi @alice and @josé", "hi <MENTION> and <MENTION>"),
    ("@al and @alice", "<MENTION> and <MENTION>"),
    ("mail ada@example.com now", "mail <EMAIL_ADDRESS> now"),
    ("call +1 (202) 555-0143", "call <PHONE_NUMBER>"),
    ("pay 4111 1111 1111 1111", "pay <CREDIT_CARD>"),
    ("due 2020-04-07 10:30", "due <DATE_TIME>"),
    ("from New York to Paris", "from <LOCATION> to <LOCATION>"),
    ("see https://a.example.com/p/q;v=1?x=2#top", "see cleaned_url: a.example.com /p/q v=1 x=2 top"),
    ("https://example.com", "cleaned_url: example.com    "),
    ("www.example.com/a?b=1", "cleaned_url:  www.example.com/a  b=1 "),
    ("https://example.com/@alice?to=ada@example.com", "cleaned_url: example.com /<MENTION>  to=<EMAIL_ADDRESS> "),
    ("Ada at 192.0.2.1", "Ada at 192.0.2.1"),
    ("😀 @alice", "😀 <MENTION>"),
    ("", ""),
    (None, None),
    ("ref 4111111111111112", "ref 4111111111111112"),
    ("see you April 7, 2020", "see you <DATE_TIME>"),
    ("NEW YORK and new york", "<LOCATION> and <LOCATION>"),
    ("Yorkshire and York.", "Yorkshire and <LOCATION>."),
    ("at 10:30 amazing", "at <DATE_TIME> amazing"),
    ("a\u00a0https://x.example/p\u00a0b", "a\u00a0cleaned_url: x.example /p   \u00a0b"),
    ("on 7 March and Mar 3", "on <DATE_TIME> and <DATE_TIME>"),
]


def _one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "t string")
    return df.select(expr(F.col("t")).alias("o")).first()["o"]


@pytest.mark.parametrize("text,expected", POLICY_CASES)
def test_default_policy(spark, text, expected):
    assert _one(spark, text, lambda c: T.redact_text(c, PLACES)) == expected


def test_legacy_rule_leaves_suffix(spark):
    df = spark.createDataFrame([("@al and @alice",)], "t string")
    found = T.detect_pii(F.col("t"), PLACES)
    from postmask.operators.redact import redact_by_value

    out = df.select(redact_by_value(F.col("t"), found).alias("o")).first()["o"]
    assert out == "<MENTION> and <MENTION>ice"


def test_offsets_count_code_points(spark):
    df = spark.createDataFrame([("😀 @alice",)], "t string")
    rows = df.select(F.inline(T.detect_pii(F.col("t"), PLACES))).collect()
    assert [(r.entity_type, r.start, r.end, r.value) for r in rows] == [("MENTION", 2, 8, "@alice")]


@pytest.mark.parametrize(
    "url,expected",
    [
        ("https://u:pw@example.com:8080/x", "cleaned_url: u:pw@example.com:8080 /x   "),
        ("https://example.com/a;x/b;y;z", "cleaned_url: example.com /a;x/b y;z  "),
        ("https://example.com/a;x/b", "cleaned_url: example.com /a;x/b   "),
        ("https://example.com/a|b", "cleaned_url: example.com /a|b   "),
        (None, None),
    ],
)
def test_clean_url(spark, url, expected):
    assert _one(spark, url, clean_url) == expected


def test_clean_url_matches_urlparse(spark):
    from urllib.parse import urlparse

    urls = [
        "https://example.com/a/b;p?q=1#f",
        "HTTP://Example.COM:80/",
        "example.com/a?b",
        "ftp://u@h/x;y",
        "https://h/a;b/c;d?e#g#h",
        "//h/p",
    ]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = {r.u: r.c for r in df.select("u", clean_url(F.col("u")).alias("c")).collect()}
    for u in urls:
        p = urlparse(u)
        assert got[u] == f"cleaned_url: {p.netloc} {p.path} {p.params} {p.query} {p.fragment}"


def test_pseudonym_hash_known_value(spark):
    assert _one(spark, "Ada Example", lambda c: pseudonym_hash(c, "k")) == 141860841662753770


def test_luhn(spark):
    df = spark.createDataFrame([("4111111111111111",), ("4111111111111112",), ("79927398713",)], "v string")
    got = [r.ok for r in df.select(T.luhn_valid(F.col("v")).alias("ok")).collect()]
    assert got == [True, False, True]


def test_recognizer_boundaries_are_ascii(spark):
    from postmask.operators.detect import ascii_boundaries
    from postmask.functions.text import find_spans

    df = spark.createDataFrame([("é12 a12 12 [\\b]",)], "t string")
    pattern = ascii_boundaries(r"\b\d+\b")
    got = [r.value for r in df.select(F.inline(find_spans(F.col("t"), pattern))).collect()]
    assert got == ["12", "12"]
    assert ascii_boundaries(r"[\b]x\b").startswith(r"[\b]x(?:")


def test_texts_holding_marker_characters(spark):
    from postmask.functions.text import CLOSE_MARK, OPEN_MARK

    text = f"a{OPEN_MARK} @bo x{CLOSE_MARK} 4111 1111 1111 1111"
    df = spark.createDataFrame([(text,)], "t string")
    out = df.select(T.redact_text(F.col("t"), None).alias("o")).first()["o"]
    assert out == f"a{OPEN_MARK} <MENTION> x{CLOSE_MARK} <CREDIT_CARD>"
    spans = df.select(F.inline(T.detect_pii(F.col("t"), None))).collect()
    assert [(s.entity_type, s.start, s.end) for s in spans] == [("MENTION", 3, 6), ("CREDIT_CARD", 10, 29)]
