import random
import re
from collections import Counter
from math import comb

import numpy as np
from pyspark.sql import functions as F

from postmask.llm.quality_rules import binomial_tail, measure, quality_rules


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(lines), len(repeated),
            len(re.findall("[A-Z]", text)), len(re.findall(r"[!-/:-@\[-`{-~]", text)))


def test_same_as_plain_measures(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    eight = "a b c d e f g h"
    odd = [None, "", " \n\t", eight, f"{eight} {eight}", f"{eight} x {eight}", "a " * 9, "a " * 8, " é  x\x1cy\x85\n é  x\x1cy\x85",
           "a\r\nb\n a\r\n\na\r", "<b>|&$%*#\x00_~", "😀 " * 30, "a b " * 50_000]
    rows += [(9000 + i, t) for i, t in enumerate(odd)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_words", F.lit("clash")).repartition(4)
    found = {r.doc_id: tuple(r)[2:] for r in measure(docs, F.lit("x")).collect()}
    assert found == {k: plain_measures(t) for k, t in rows}


def test_binomial_tail():
    cases = [(k, n, p) for n in (1, 30, 700) for k in (0, 1, 5, 20) for p in (0.01, 0.1) if k < n * p]
    for k, n, p in cases:
        exact = sum(comb(n, j) * p**j * (1 - p) ** (n - j) for j in range(k + 1))
        assert abs(binomial_tail(np.array([k]), np.array([n]), p)[0] / exact - 1) < 1e-9
    assert binomial_tail(np.array([5, 0]), np.array([10, 0]), 0.1).tolist() == [1, 1]
    assert 0 < binomial_tail(np.array([10**6 - 5000]), np.array([10**9]), 0.001)[0] < 1e-6


def corpus(rng, n, shout):
    """Made-up documents: bad ones carry signs after words, and in one stratum good ones do too."""
    rows = []
    for i in range(n):
        good, stratum = rng.random() < 0.7, rng.choice(["a", "b", None])
        signs = "#" if not good or stratum == shout and rng.random() < 0.5 else ""
        words = ["".join(rng.choice("abcdefghij") for _ in range(5)) + signs for _ in range(30)]
        rows.append((i, " ".join(words), stratum, int(good)))
    return rows


def test_thresholds_reject_bad_documents_and_few_good_ones(spark):
    rows = corpus(random.Random(3), 9000, "b")
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int").repartition(4)
    labels = table.where("doc_id < 6000 or doc_id % 2 = 0").select("doc_id", "quality")
    kept = {r.doc_id: r.kept for r in quality_rules(table, labels, F.col("lang")).collect()}
    assert len(kept) == len(rows)
    # Where good documents look like bad ones, no rule is safe and all stay.
    assert all(kept[k] == (bool(good) or stratum == "b") for k, _, stratum, good in rows)


def test_too_few_labels_and_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(1, text), (1, text), (2, text + "#"), (3, None), (None, text), (4, " ".join(["w"] * 20))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 0), (None, 1), (3, None), (77, 1)], "doc_id long, quality int")
    found = sorted((r.doc_id or 0, r.base_failed, r.kept) for r in quality_rules(docs, labels, F.lit(None)).collect())
    assert found == [(0, False, True), (1, False, True), (1, False, True), (2, False, True), (3, True, False), (4, True, False)]
    assert quality_rules(docs.limit(0), labels.limit(0), F.lit(None)).collect() == []
