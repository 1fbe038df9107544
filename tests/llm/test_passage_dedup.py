import random
from collections import Counter

import numpy as np

from postmask.llm.passage_dedup import Gaps, repeated_passages


def test_planted_passages(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    prose = lambda n: [word() for _ in range(n)]
    passages = [prose(rng.randrange(51, 90)) for _ in range(6)]
    line = prose(20)
    texts, has = {0: None, 1: "", 2: "few words"}, {}
    for i in range(10, 110):
        has[i] = rng.choice([None, None, *range(6)])
        inner = list(passages[has[i]]) if has[i] is not None else []
        if i % 5 == 0 and len(inner) > 70:
            inner[3] = "changed"
        texts[i] = "  ".join(prose(rng.randrange(80)) + line + inner + prose(rng.randrange(80)))
    texts[200], texts[201] = texts[10].upper(), texts[10]
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, key string").repartition(4)
    rows = {r.doc_id: r for r in repeated_passages(docs).collect()}
    first = {p: min(i for i, x in has.items() if x == p) for p in range(6)}
    expected = {i: i if p is None else first[p] for i, p in has.items()} | {0: 0, 1: 1, 2: 2}
    expected[200] = expected[201] = expected[10]
    assert {i: r.class_id for i, r in rows.items()} == expected
    members = Counter(r.class_id for r in rows.values())
    assert all((r.n_links > 0) == (members[r.class_id] > 1) for r in rows.values())


def prose(rng, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


def linked(spark, texts: dict[int, list[str]]) -> dict[int, tuple[int, int]]:
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string")
    return {r.doc_id: (r.class_id, r.n_links) for r in repeated_passages(docs.repartition(4)).collect()}


def test_passage_after_a_shared_header(spark):
    rng, texts = random.Random(1), {}
    for i in range(0, 400, 2):
        header, inner, gap = prose(rng, 35), prose(rng, 54), rng.randrange(20, 60)
        inner_too = [*inner[:27], "changed", *inner[28:]] if i % 4 else inner
        texts[i] = header + prose(rng, gap) + inner + prose(rng, 30)
        texts[i + 1] = header + prose(rng, gap) + inner_too + prose(rng, 30)
    assert linked(spark, texts) == {i: (i - i % 2, 1) for i in texts}


def test_first_document_with_part_of_a_passage(spark):
    rng, texts = random.Random(2), {}
    for i in range(0, 600, 3):
        inner = prose(rng, 50)
        texts[i] = prose(rng, 20) + inner[5:45] + prose(rng, 20)
        texts[i + 1], texts[i + 2] = (prose(rng, 20) + inner + prose(rng, 20) for _ in range(2))
    assert linked(spark, texts) == {i: (i, 0) if i % 3 == 0 else (i - i % 3 + 1, 1) for i in texts}


def test_changed_passage_of_which_the_first_document_has_a_part(spark):
    rng, texts = random.Random(4), {}
    for i in range(0, 900, 3):
        inner, at = prose(rng, 50), rng.randrange(5, 45)
        instead = [["changed"], ["added", inner[at]], []][i // 3 % 3]
        texts[i] = prose(rng, 30) + (inner[:at] if at > 25 else inner[at + 1 :]) + prose(rng, 30)
        texts[i + 1] = prose(rng, 20) + inner + prose(rng, 20)
        texts[i + 2] = prose(rng, 20) + inner[:at] + instead + inner[at + 1 :] + prose(rng, 20)
    assert linked(spark, texts) == {i: (i, 0) if i % 3 == 0 else (i - i % 3 + 1, 1) for i in texts}


def test_one_changed_word(spark):
    rng, texts = random.Random(3), {}
    for i in range(0, 800, 2):
        inner = prose(rng, 50)
        at = i // 2 % 50
        texts[i] = prose(rng, 30) + inner + prose(rng, 30)
        texts[i + 1] = prose(rng, 40) + inner[:at] + ["changed"] + inner[at + 1 :] + prose(rng, 20)
    assert linked(spark, texts) == {i: (i - i % 2, 1) for i in texts}


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_rows_without_id_and_repeated_rows(spark):
    rng = random.Random(13)
    shared = prose(rng, 60)
    text = lambda *inner: " ".join([*prose(rng, 40), *inner, *prose(rng, 40)])
    rows = [(5, text(*shared)), (None, text(*shared)), (7, text()), (7, text()), (None, text()), (None, None), (9, text(*shared))]
    rows[3] = rows[2]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert Counter((r.doc_id, r.class_id if r.class_id < 2**62 else None, r.n_links > 0) for r in found) == Counter(
        [(5, 5, True), (None, 5, True), (9, 5, True), (7, 7, False), (7, 7, False), (None, None, False), (None, None, False)])


def test_changed_words_are_sought_only_inside_common_passages():
    rng = np.random.default_rng(5)
    plain = np.r_[rng.integers(1, 2**63, 680, dtype=np.uint64), np.uint64(0)]
    common = np.zeros(681, bool)
    common[300:380] = True
    text = np.zeros(681, int)
    gaps = Gaps(plain, text, common, shingle=5, kept=41)
    whole, _ = gaps.passages()
    assert whole.tolist() == sorted([2 * s for s in range(300, 336)] + [2 * s + 1 for s in range(300, 335)])
    # One other word at place 344 changes the five shingles that hold it, which no other text has then.
    changed, others = plain.copy(), common.copy()
    changed[340:345] += np.uint64(1)
    others[340:345] = False
    near = Gaps(changed, text, others, shingle=5, kept=41)
    places, _ = near.passages()
    assert places.tolist() == [2 * s + 1 for s in range(300, 335)]
    found, sides = near.sides(places)
    assert sorted(found.tolist()) == places.tolist()
    assert set(sides.tolist()) <= set(gaps.sides(whole)[1].tolist())
