"""The trained tagger finds places and dates in posts, and names, that it hasn't seen."""

import random

import pytest
from pyspark.sql import functions as F

from postmask.operators.detect import with_findings
from postmask.operators.places import gazetteer_places
from postmask.operators.tagger import TYPES, Tagger, fit, train_tagger


def measured(tagger: Tagger, rows, kind: str) -> tuple[float, float]:
    """Precision and recall of the tagger's spans."""
    found = {(i, a, b) for i, spans in enumerate(tagger.many([t for t, _ in rows])) for k, a, b, _ in spans if k == kind}
    real = {(i, a, b) for i, (_, spans) in enumerate(rows) for k, a, b in spans if k == kind}
    return len(found & real) / len(found), len(found & real) / len(real)


def test_held_out_posts(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    places = gazetteer_places(spark.read.parquet(f"{tables}/gazetteer.parquet"))
    posts = spark.read.parquet(f"{tables}/tweets.parquet").select("text")
    tagger = train_tagger(posts, places, most_posts=3000)
    others = posts.where("text != ''").distinct().orderBy(F.xxhash64("text"), "text").offset(3000)
    named = lambda f: f.entity_type in TYPES and (f.entity_type == "DATE_TIME" or f.value != f.value.lower())
    rows = [(r.text, [(f.entity_type, f.start, f.end) for f in r.found if named(f)]) for r in with_findings(others, places).collect()]
    for kind in TYPES:
        precision, recall = measured(tagger, rows, kind)
        assert precision > 0.85 and recall > 0.85, (kind, precision, recall)


def test_names_that_training_had_not(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randrange(3, 9)))

    def posts(n):
        for _ in range(n):
            words, place = [word() for _ in range(8)], word().title()
            at = rng.randrange(1, 8)
            text = " ".join([*words[:at], "in", place, *words[at:]])
            start = len(" ".join([*words[:at], "in"])) + 1
            yield text, [("LOCATION", start, start + len(place))]

    known = list(posts(400))
    assert measured(fit(*zip(*known, strict=True)), list(posts(400)), "LOCATION") == pytest.approx((1, 1), abs=0.02)
    assert fit([], [])("Rome") == []
