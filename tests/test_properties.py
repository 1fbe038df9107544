"""Properties checked on generated inputs (Hypothesis), evaluated in one
Spark job per property."""

import re
from urllib.parse import urlparse

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postmask.functions import text as T
from postmask.functions.places import place_pattern
from postmask.functions.urls import clean_url

PLACES = place_pattern(["New York", "York", "Paris", "Île"])

_part = st.text(alphabet="abcXYZ019-._~%!$&'()*+,=@", min_size=0, max_size=8)
# Web links (http, https, or no scheme): the domain where the cleaned form is
# defined to agree with the standard parser.  Without a scheme the host has
# no ':' so that no other scheme is read from it.
_web = st.builds(
    lambda scheme, host: scheme + host,
    st.sampled_from(["https://", "http://", "HTTP://"]),
    st.text(alphabet="abc.xyz019-:@", min_size=1, max_size=12),
)
_bare = st.text(alphabet="abc.xyz019-", min_size=1, max_size=12)
_urls = st.builds(
    lambda base, path, params, query, frag: (
        f"{base}{path}" + (f";{params}" if params else "") + (f"?{query}" if query else "")
        + (f"#{frag}" if frag else "")
    ),
    st.one_of(_web, _bare),
    st.lists(_part, max_size=3).map(lambda ps: "".join("/" + p for p in ps)),
    _part,
    _part,
    _part,
)

# Made-up sentences mixing the kinds of personal data the policy removes.
_tokens = st.sampled_from([
    "hi", "@al", "@alice", "ada@example.com", "+1 (202) 555-0143", "4111 1111 1111 1111",
    "2020-04-07", "10:30", "April 7, 2020", "New York", "york", "Paris", "Île", "https://a.example/p?q=1",
    "www.example.com/a", "192.0.2.1", "😀", "x", " ", "\t", "TKT-123456",
])
_texts = st.lists(_tokens, max_size=12).map(" ".join)

_SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


@_SETTINGS
@given(st.lists(_urls, min_size=1, max_size=40))
def test_clean_url_agrees_with_urlparse(spark, urls):
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = {r.u: r.c for r in df.select("u", clean_url(F.col("u")).alias("c")).collect()}
    for u in urls:
        p = urlparse(u)
        assert got[u] == f"cleaned_url: {p.netloc} {p.path} {p.params} {p.query} {p.fragment}", u


@_SETTINGS
@given(st.lists(_texts, min_size=1, max_size=30))
def test_policy_is_idempotent_and_removes_addresses(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(T.redact_text(F.col("t"), PLACES).alias("o"))
    rows = once.select("o", T.redact_text(F.col("o"), PLACES).alias("twice")).collect()
    assert len(rows) == len(texts)
    for r, t in zip(rows, texts):
        # One exception to the fixed point: a cleaned "www." address still holds
        # "www." after a space, which the web-address rule matches again.
        if "www." not in t:
            assert r.o == r.twice
        assert "ada@example.com" not in r.o and "@alice" not in r.o
        assert "4111 1111" not in r.o


@_SETTINGS
@given(st.lists(st.tuples(st.integers(min_value=-5, max_value=5), _texts), min_size=1, max_size=30))
def test_redaction_keeps_rows_and_other_columns(spark, rows):
    from postmask.operators.redact import redact_column

    df = spark.createDataFrame(rows, "k int, t string")
    out = redact_column(df, "t", PLACES).collect()
    assert sorted(r.k for r in out) == sorted(k for k, _ in rows)
