"""A gazetteer in memory and as a table finds the same places."""

import random

from pyspark.sql import functions as F

from postmask.functions.places import PlaceNames, place_pattern
from postmask.functions.text import default_policy, redact_location
from postmask.operators.detect import load_recognizers, top_level_findings, without_conditions
from postmask.operators.places import PlaceTable, SharedPlaces, gazetteer_places
from postmask.operators.redact import redact_column

NAMES = ["Washington, D.C.", "Washington", "St. John's", "'s-Hertogenbosch", "New York", "York", "(Old) Town", "Ömsk", " Rome ", "", None]
TEXTS = [
    "from Washington, D.C. to new york", "Washington, D.C.x and Washington", "in 's-hertogenbosch, x's-hertogenbosch",
    "(old) town (Old) Townhall a(Old) Town", "ömsk rome romeo _rome", "york New Yorker", "😀 St. John's😀Rome", "", None,
    "york " * 3000, "from Washington, D.C. to new york",
]


def _both(spark):
    gazetteer = spark.createDataFrame([(n,) for n in NAMES], "name string")
    pattern, table = gazetteer_places(gazetteer), gazetteer_places(gazetteer, max_names=3)
    assert isinstance(pattern, SharedPlaces) and isinstance(table, PlaceTable)
    return pattern, table


def test_memory_and_table_agree(spark):
    texts = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string")
    policy = default_policy() | {"LOCATION": lambda name: F.concat(F.lit("<"), F.upper(name), F.lit(">"))}
    results = []
    for places in _both(spark):
        found = sorted(map(tuple, top_level_findings(texts, places).collect()))
        plain = {r.id: r.text for r in redact_column(texts, "text", places).collect()}
        named = {r.id: r.text for r in redact_column(texts, "text", places, policy).collect()}
        results.append((found, plain, named))
    assert results[0] == results[1]
    _, plain, named = results[1]
    assert plain[0] == "from <LOCATION> to <LOCATION>"
    assert named[0] == "from <WASHINGTON, D.C.> to <NEW YORK>"
    assert plain[7] == "" and plain[8] is None


def test_names_in_memory_match_the_pattern(spark):
    """The automaton and the regular expression agree on case, word edges and overlaps."""
    rng = random.Random(2)
    names = ["ab", "a b", "b a", "abba", "Straße", "İzmir", "ΟΔΟΣ", "b", "é!", "b a b a", "_x", "K2"]
    parts = [*"ab", "a b", "AB", "STRAßE", "izmir", "οδος", "ΟΔΟς", "é!", "É!", "_x", "k2", "\u212a2", "1", "😀", ".", "\u0301"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(12))) for _ in range(4000)]
    texts += ["a b " * 30_000, None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    expected = rows.select("t", redact_location(F.col("t"), place_pattern(names)).alias("out")).collect()
    found = PlaceNames(names)
    assert sum(r.t != r.out for r in expected) > 2000
    for r in expected:
        assert r.t is None or found.replace(r.t, "<LOCATION>") == r.out


def test_recognizers_that_can_match_nothing_are_refused(spark):
    rows = [
        ("T", "look ahead", "z*(?=q)", False, 1.0, True), ("T", "boundary", r"\b", False, 1.0, True),
        ("T", "behind", "(?<=a)(b)?", False, 1.0, True), ("T", "good", r"(?<![a-z])x+(?=[)^])\b", True, 0.5, True),
        ("T", "class", r"[\](?=]", False, 1.0, True), ("T", "off", "a", False, 1.0, False),
    ]
    rows += [("T", f"word {i:04}", f"w{i}", False, 1.0, True) for i in range(600)]
    table = spark.createDataFrame(rows, "entity_type string, pattern_name string, regex string, ignore_case boolean, score double, enabled boolean")
    usable = [r["pattern_name"] for r in load_recognizers(table)]
    assert usable[:2] == ["class", "good"] and len(usable) == 602
    assert without_conditions("^a$") == "(?:)a(?:)"
