import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postmask.llm.resampling import resample, word_buckets


def features(text, longest):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), runs


def resampled(docs, target, percent, longest, buckets, least_words):
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    corpus = Counter(bucket(x) for _, t in docs for x in features(t, longest)[1])
    wanted = Counter(bucket(x) for t in target for x in features(t, longest)[1])
    s, t = corpus.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets))))
    rows, fits = {}, []
    for key, text in docs:
        n_words, runs = features(text, longest)
        weight = sum(gain(bucket(x)) for x in runs)
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[key] = [n_words, len(runs), weight, score, None]
        fits += [(-score, key)] if n_words >= least_words else []
    for rank, (_, key) in enumerate(sorted(fits)[: len(fits) * percent // 100]):
        rows[key][4] = rank + 1
    return {(k, *r) for k, r in rows.items()}


@pytest.mark.parametrize("longest, percent, buckets", [(1, 10, 10_000), (3, 45, 50)])
def test_same_as_plain_counts(spark, data_dir, longest, percent, buckets):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    target = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    rows += [(5000, None), (5001, ""), (5002, "É ÉÉ\x00é-É9 " * 30), (5003, "... !"), (5004, "one"), (-3, "Of THE " * 4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).withColumn("range", F.lit("clash"))
    found = resample(docs, target, percent, longest, buckets)
    assert found.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    expected = resampled(rows, [r.text for r in target.collect()], percent, longest, buckets, 20)
    assert set(map(tuple, found.collect())) == expected


def test_runs_stay_inside_their_text():
    buckets, owner, n_words = word_buckets(pa.array(["a b", None, "b", "a b"]), 2, 1000)
    found = sorted(zip(owner.tolist(), buckets.tolist(), strict=True))
    of = lambda run: zlib.crc32(run.encode()) % 1000
    assert found == sorted([(i, of(x)) for i in (0, 3) for x in ("a", "b", "a b")] + [(2, of("b"))])
    assert n_words.tolist() == [2, 0, 1, 2]


def test_rows_after_the_first_few_hundred(spark):
    rows = [(i, " ".join(f"Word{(i * k) % 97}" for k in range(25))) for i in range(700)]
    docs, target = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([("Word1 word5",)], "text string")
    assert set(map(tuple, resample(docs.coalesce(1), target).collect())) == resampled(rows, ["Word1 word5"], 10, 1, 10_000, 20)


def test_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(25))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id long, text string")
    empty = spark.createDataFrame([], "text string")
    rows = resample(docs, empty, percent=100).orderBy("doc_id", "rank").collect()
    assert [(r.doc_id, r.rank) for r in rows] == [(None, None), (1, 1), (1, 2), (2, None)]
    assert resample(docs.limit(0), empty).collect() == []
