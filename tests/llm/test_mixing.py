import random

import numpy as np

from postmask.llm.mixing import mix, subset_counts


def shares(sizes: dict, weights: list[float], share: float, cap: float) -> dict:
    """Targets by handing out what is over again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = 0.0
        for s in list(open_):
            if target[s] >= cap * sizes[s]:
                left += target[s] - cap * sizes[s]
                target[s] = cap * sizes[s]
                open_.discard(s)
    return target


def test_subset_counts():
    rng = random.Random(2)
    for _ in range(60):
        sizes = np.array(sorted(rng.sample(range(0, 3000), 40)))
        counts = np.array([rng.randrange(1, 30) for _ in sizes])
        budget = rng.randrange(int((sizes * counts).sum()) + 5)
        taken = subset_counts(sizes, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        assert 0 <= budget - (sizes * taken).sum() <= 5 or budget < 3000
    assert subset_counts(np.array([4, 6]), np.array([3, 1]), 11).tolist() == [1, 1]


def test_short_and_long_documents_alike():
    for n, share in [(2000, 0.6), (2000, 0.86), (300, 0.6)]:
        sizes = np.arange(1, n + 1)
        taken = subset_counts(sizes, np.ones(n, np.int64), int(sizes.sum() * share))
        assert abs(int(sizes.sum() * share) - (sizes * taken).sum()) <= 1
        assert all(abs(tenth.mean() - share) < 0.2 for tenth in np.split(taken, 10))
    long = np.array([10, 50_000, 90_000])
    for budget in range(0, 700_000, 9_000):
        assert (long * subset_counts(long, np.array([5, 4, 6]), budget)).sum() <= budget


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randrange(300), rng.choice(["a", "a", "a", "b", "c", "é", None])) for i in range(1500)]
    rows += [(5000 + i, t, s) for i, (t, s) in enumerate([(None, "a"), ("", "b"), (None, None), ("one two", "tiny"), ("x", "zero")])]
    rows += [(9000, "same text", "a"), (9000, "same text", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    found = mix(docs, [3, 1, 2]).collect()
    assert len(found) == len(rows)
    sizes: dict = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    expected = shares(sizes, [3, 1, 2], 1.5, 2.0)
    for source, size in sizes.items():
        own = [r for r in found if r.source == source]
        assert all(r.source_size == size and abs(r.target - expected[source]) < 1e-6 for r in own)
        assert abs(sum(r.copies * r.size for r in own) - expected[source]) <= 1
        assert all(0 <= r.copies <= 2 for r in own)
    again = mix(docs.repartition(3), [3, 1, 2]).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in found)
    assert mix(docs.limit(0), [3, 1, 2]).collect() == []
