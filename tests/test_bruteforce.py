"""Spark jobs compared with plain-Python versions over the sf0.01 tables."""

import ast
import json
import os
import random

import regex
from pyspark.sql import functions as F

from postmask.functions import patterns as P
from postmask.functions import text as T
from postmask.plans import files, jobs

SCALE = "sf0.01"


def _py(pattern: str) -> "regex.Pattern":
    """A Java pattern of the policy in Python's regex dialect."""
    return regex.compile(pattern.replace("IsWhite_Space", "White_Space"), regex.V0)


def _tables(data_dir):
    return os.path.join(data_dir, SCALE)


def test_findings_obey_offset_law(spark, data_dir):
    from postmask.operators.detect import top_level_findings

    tweets = spark.read.parquet(f"{_tables(data_dir)}/tweets.parquet")
    # Key each row by its own text so that repeated and null ids do not mix.
    keyed = tweets.select(F.xxhash64("text").alias("id"), "text").distinct()
    texts = {r.id: r.text for r in keyed.collect()}
    rows = top_level_findings(keyed, jobs.places(spark, _tables(data_dir))).collect()
    assert rows
    for r in rows:
        assert texts[r.id][r.start:r.end] == r.value


def test_single_rules_match_python(spark, data_dir):
    cases = {
        "redact_email": (P.EMAIL_PATTERN, "<EMAIL_ADDRESS>"),
        "redact_mention": (P.MENTION_PATTERN, "<MENTION>"),
        "redact_phone": (P.PHONE_PATTERN, "<PHONE_NUMBER>"),
        "redact_date_time": (P.DATE_TIME_PATTERN, "<DATE_TIME>"),
    }
    base = spark.read.parquet(f"{_tables(data_dir)}/tweets.parquet").select("id", "text").collect()
    for name, (pattern, placeholder) in cases.items():
        got = getattr(jobs, name + "_job")(spark, _tables(data_dir)).collect()
        rx = _py(pattern)
        want = sorted(((r.id, None if r.text is None else rx.sub(placeholder, r.text)) for r in base), key=repr)
        assert sorted(((r.id, r.text) for r in got), key=repr) == want, name


def _luhn(s):
    digits = [int(c) for c in s if c.isdigit()][::-1]
    total = sum(d if i % 2 == 0 else (d * 2 - 9 if d * 2 > 9 else d * 2) for i, d in enumerate(digits))
    return bool(digits) and total % 10 == 0


def _without_cards(text):
    """Each start in turn: a number that passes is replaced, one that fails hides nothing."""
    rx, out, i = _py(P.CREDIT_CARD_PATTERN), [], 0
    while i < len(text):
        m = rx.match(text, i)
        if m and _luhn(m.group()):
            out.append("<CREDIT_CARD>")
            i = m.end()
        else:
            out.append(text[i])
            i += 1
    return "".join(out)


def test_card_rule_matches_python(spark, data_dir):
    base = spark.read.parquet(f"{_tables(data_dir)}/tweets.parquet").select("id", "text").collect()
    got = jobs.redact_credit_card_job(spark, _tables(data_dir)).collect()
    want = sorted(((r.id, None if r.text is None else _without_cards(r.text)) for r in base), key=repr)
    assert sorted(((r.id, r.text) for r in got), key=repr) == want


def test_card_rule_among_other_digit_groups(spark):
    """Random runs of digit groups, made up for the test, some of them card numbers."""
    import random

    rng = random.Random(7)
    groups = ["4111", "1111", "1111", "1111", "2026", "3782", "822463", "10005", "4111111111111111", "12", "1234567"]
    texts = ["".join(rng.choice(groups) + rng.choice([" ", "-", " ", "  ", "x", ", "]) for _ in range(12)) for _ in range(300)]
    texts += ["in 2026 4111 1111 1111 1111", "1234 " * 5000 + "4111 1111 1111 1111", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", T.redact_credit_card(F.col("t")).alias("out"), T.rule_findings(F.col("t"), "CREDIT_CARD", None).alias("found")).collect()
    assert any(r.found for r in rows)
    for r in rows:
        assert r.out == (None if r.t is None else _without_cards(r.t))
        assert all(r.t[s.start:s.end] == s.value for s in r.found or [])
        assert len(r.found or []) == (r.out or "").count("<CREDIT_CARD>")


def _places_bruteforce(text, names):
    """Leftmost, then longest, case-insensitive whole-word place matches."""
    folded = text.lower()
    word = regex.compile(r"[\p{L}\p{Nd}_]")
    out, i = [], 0
    keys = sorted({n.lower() for n in names}, key=len, reverse=True)
    while i < len(text):
        hit = None
        if i == 0 or not word.match(text[i - 1]):
            for k in keys:
                j = i + len(k)
                if folded.startswith(k, i) and (j == len(text) or not word.match(text[j])):
                    hit = j
                    break
        if hit:
            out.append("<LOCATION>")
            i = hit
        else:
            out.append(text[i])
            i += 1
    return "".join(out)


def test_location_rule_matches_bruteforce(spark, data_dir):
    gaz = spark.read.parquet(f"{_tables(data_dir)}/gazetteer.parquet").collect()
    names = {regex.sub(r"^\s+|\s+$", "", r.name) for r in gaz}
    names = {n for n in names if n}
    base = spark.read.parquet(f"{_tables(data_dir)}/tweets.parquet").select("id", "text").collect()
    got = {(r.id, r.text) for r in jobs.redact_location_job(spark, _tables(data_dir)).collect()}
    want = {(r.id, None if r.text is None else _places_bruteforce(r.text, names)) for r in base}
    assert got == want


def _classify(line):
    s = line[:-1] if line.endswith("\r") else line
    if not s.strip():
        return "blank"
    try:
        v = json.loads(s)
        if not isinstance(v, dict):
            return "not_object"
    except ValueError:
        try:
            v = ast.literal_eval(s.strip())
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            return "unparseable"
        if not isinstance(v, dict):
            return "unparseable"
    for a in ("retweeted_status", "quoted_status"):
        x = v.get(a)
        if x is not None and not isinstance(x, dict):
            return "embedded_not_object"
        if isinstance(x, dict):
            for b in ("retweeted_status", "quoted_status"):
                y = x.get(b)
                if y is not None and not isinstance(y, dict):
                    return "embedded_not_object"
    return "post"


def test_line_classification_matches_python(spark, data_dir):
    lines = spark.read.parquet(f"{_tables(data_dir)}/tweet_lines.parquet").collect()
    want = {(r.file_path, r.line_no): _classify(r.line) for r in lines}
    rejected = {(r.file_path, r.line_no): r.reason for r in files.reject_unreadable_lines_job(spark, _tables(data_dir)).collect()}
    posts = {(r.file_path, r.line_no) for r in files.scan_ndjson_lenient_job(spark, _tables(data_dir)).collect()}
    for key, kind in want.items():
        if kind == "post":
            assert key in posts, key
        elif kind == "blank":
            assert key not in posts and key not in rejected
        else:
            assert rejected.get(key) == kind, (key, kind)


def test_counts_add_up(spark, data_dir):
    c = files.count_processed_job(spark, _tables(data_dir)).first()
    assert c.posts + c.blank + c.rejected == c.lines
    assert c.posts == c.json_posts + c.literal_posts


def test_large_gazetteer_join_matches_pattern(spark, data_dir):
    from postmask.operators.places import PlaceTable, gazetteer_places
    from postmask.operators.redact import redact_column

    tables = _tables(data_dir)
    gaz = spark.read.parquet(f"{tables}/gazetteer.parquet")
    pattern = gazetteer_places(gaz)
    table = gazetteer_places(gaz, max_names=0)
    assert isinstance(table, PlaceTable)
    tweets = spark.read.parquet(f"{tables}/tweets.parquet").select("id", "text")
    by_pattern = redact_column(tweets, "text", pattern).collect()
    by_join = redact_column(tweets, "text", table).collect()
    assert sorted(by_join, key=repr) == sorted(by_pattern, key=repr)


def test_large_gazetteer_findings_match_pattern(spark, data_dir):
    from postmask.operators.detect import top_level_findings
    from postmask.operators.places import gazetteer_places

    tables = _tables(data_dir)
    gaz = spark.read.parquet(f"{tables}/gazetteer.parquet")
    tweets = spark.read.parquet(f"{tables}/tweets.parquet").select("id", "text")
    by_pattern = top_level_findings(tweets, gazetteer_places(gaz)).collect()
    by_join = top_level_findings(tweets, gazetteer_places(gaz, max_names=0)).collect()
    assert sorted(by_join, key=repr) == sorted(by_pattern, key=repr)


def test_large_gazetteer_reports_match_pattern(spark, data_dir, monkeypatch):
    from postmask.operators import places as places_mod
    from postmask.plans import jobs as jobs_mod

    tables = _tables(data_dir)
    want_types = sorted(jobs_mod.findings_by_type_job(spark, tables).collect(), key=repr)
    want_authors = sorted(jobs_mod.pii_exposure_by_author_job(spark, tables, "k").collect(), key=repr)
    want_legacy = sorted(jobs_mod.redact_by_value_job(spark, tables).collect(), key=repr)
    monkeypatch.setattr(jobs_mod, "gazetteer_places", lambda g: places_mod.gazetteer_places(g, max_names=0))
    assert sorted(jobs_mod.findings_by_type_job(spark, tables).collect(), key=repr) == want_types
    assert sorted(jobs_mod.pii_exposure_by_author_job(spark, tables, "k").collect(), key=repr) == want_authors
    assert sorted(jobs_mod.redact_by_value_job(spark, tables).collect(), key=repr) == want_legacy


def _glob_bruteforce(path, pattern):
    """Shell glob where wildcards never cross '/': compare segment by segment."""
    import fnmatch

    parts, pats = path.split("/"), pattern.split("/")
    return len(parts) == len(pats) and all(fnmatch.fnmatchcase(a, b) for a, b in zip(parts, pats))


def test_findings_in_stretches_match_separate_rules(spark, data_dir):
    """Cutting out the stretches that can hold a match loses none and moves none."""
    rng = random.Random(12)
    # Made-up pieces of personal data, joined in ways that put matches next to each other.
    pieces = ["jan", "5,", "2020", "12:30", "pm", "pmx", "mar", "6", "x-jan", "(555)", "123-4567", "+1", "555", "4111", "1111 1111 1111", "@ann",
              "a@b.example", "(HTTP://x.example/a;b?c", "www.a.example/12:30", "xwww.b", "wwww.c", "://", "may 9", "été", "12/3/99", "word", "."]
    texts = ["".join(rng.choice(pieces) + rng.choice([" ", " ", " ", "\n", "  ", "\t", "", " "]) for _ in range(rng.randrange(1, 14))) for _ in range(3000)]
    texts += [" ".join(["12:30 pm"] * 20_000), "x" * 100_000, "word " * 50_000 + "5 may"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").repartition(8)
    types = [t for t in P.POLICY_ORDER if t != "LOCATION"]
    separate = F.concat(*[T.rule_findings(F.col("t"), t, None) for t in types])
    both = rows.select("t", separate.alias("separate"), T.detect_pii(F.col("t"), None, types).alias("together"))
    assert both.where("size(separate) > 0").count() > 2000
    assert both.where("separate != together").select("t").take(3) == []
