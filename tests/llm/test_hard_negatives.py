import math

import numpy as np
from pyspark.sql import functions as F

from postmask.llm.hard_negatives import CoverTree, Search, hard_negatives


def mined(rows, is_anchor, positives=5, negatives=10):
    """All scores of all pairs, in plain Python."""
    usable = {}
    for key, vector, label in rows:
        if None in (key, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        usable[key] = min(usable.get(key, row), row)
    out = set()
    for a, (label, vector) in usable.items():
        if not is_anchor(a):
            continue
        scores = [(-sum(x * y for x, y in zip(vector, v, strict=False)), k, lab) for k, (lab, v) in usable.items() if k != a]
        scores.sort()
        for top, p, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [(k, -s) for s, k, lab in scores if lab != label and 30 * -top <= 100 * -s <= 90 * -top]
            out |= {(a, p, rank + 1, k, -top, s) for rank, (k, s) in enumerate(fits[:negatives])}
    return out


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)


def test_same_as_all_pairs(spark):
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(12, 10))
    rows = []
    for i in range(900):
        vector = centers[rng.integers(12)] + rng.normal(size=10) * 0.2 if i % 3 else rng.normal(size=10)
        rows.append((i, np.float32(vector).tolist(), int(rng.integers(4))))
    rows += [(900 + i, rows[5][1], i % 4) for i in range(300)]  # a hot vector
    found = hard_negatives(table(spark, rows), F.col("id") % 40 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = mined(rows, lambda k: k % 40 == 0)
    assert len(expected) > 500
    assert set(map(tuple, found.collect())) == expected


def test_odd_rows(spark):
    rows = [
        (0, [1.0, 0.0], 1), (1, [0.9, 0.1], 1), (1, [0.9, 0.1], 1), (2, [0.5, 0.5], 2), (3, [0.5], 2), (4, [], 2),
        (5, None, 2), (6, [0.5, None], 2), (7, [0.5, float("nan")], 2), (8, [0.5, float("inf")], 2), (9, [0.5, 0.5], None),
        (None, [0.5, 0.5], 2), (10, [3e38, 1.0], 2), (20, [0.0, 0.0], 3), (21, [-0.5, 0.0], 3),
    ]
    docs = table(spark, rows).withColumn("id", F.lit("clash")).withColumn("score", F.lit(1))
    found = {tuple(r) for r in hard_negatives(docs, F.col("id") % 10 == 0).collect()}
    short = [(k, v and (v + [0.0, 0.0])[:2], lab) for k, v, lab in rows if k != 10]
    assert found == mined(short, lambda k: k % 10 == 0)
    assert (0, 1, 1, 2, 230 * 256, 128 * 256) in found
    assert hard_negatives(table(spark, []), F.col("id") % 10 == 0).collect() == []


def test_bounds_hold_for_all_rows_below_a_node():
    rng = np.random.default_rng(8)
    rows = np.concatenate([rng.normal(size=(1, 6)) * 300 + rng.normal(size=(400, 6)) * 20 for _ in range(8)]).astype(np.int64)
    tree = CoverTree(rows)
    assert len(tree.members) > 8 and sum(len(m) for m in tree.members if m is not None) == len(rows)
    for query in rng.integers(-200, 200, (20, 6)):
        leaves = np.array([i for i, m in enumerate(tree.members) if m is not None])
        low, high = tree.bounds(leaves, query, float(np.sqrt((query**2).sum())))
        for leaf, a, b in zip(leaves, low, high, strict=True):
            scores = rows[tree.members[leaf]] @ query
            assert a <= scores.min() and scores.max() <= b


def test_scores_beyond_floating_point():
    rows = np.array([[2**29 + i, 1] for i in range(5)], np.int64)
    search = Search(np.arange(5), np.zeros(5, np.int64), rows, 2.0**29)
    (scores, ids), = search.best(np.array([2**29, 1]), -1, 1, False, 2, np.array([0]), np.array([2**61]))
    assert ids.tolist() == [4, 3] and scores.tolist() == [2**29 * (2**29 + 4) + 1, 2**29 * (2**29 + 3) + 1]
