import random

import pytest

from postmask.llm.decontamination import benchmark_passages


def fewest_edits(passage: str, text: str) -> int:
    """Edit distance of the passage to the nearest stretch of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def changed(rng, text: str, n: int) -> str:
    chars = list(text)
    for _ in range(n):
        i = rng.randrange(len(chars))
        chars[i : i + 1] = rng.choice([[], ["x"], [chars[i], "y"]])
    return "".join(chars)


def test_matches_brute_force(spark):
    rng = random.Random(8)
    words = "stone river cloud ash ember vale of the in and".split()
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(["", "s", "en"]) for _ in range(n))
    items = {i: prose(rng.randrange(12, 30)) for i in range(12)}
    texts = {0: None, 1: "", 2: "short"}
    for i in range(3, 60):
        hidden = changed(rng, items[rng.randrange(12)], rng.choice([0, 3, 8, 12, 20, 40]))
        texts[i] = prose(rng.randrange(30)) + " " + rng.choice([hidden, hidden.upper()]) + " " + prose(rng.randrange(30))
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, item_id int")
    bench = [*items.items(), (3, items[3]), (90, None), (91, "tiny"), (None, "x" * 99)]
    rows = benchmark_passages(docs, spark.createDataFrame(bench, "item_id long, text string")).collect()
    expected = {(d, i) for d, t in texts.items() for i, x in items.items()
                if fewest_edits(x, (t or "").lower()) <= int(len(x) * 0.1)}
    assert {(r.doc_id, r.item_id) for r in rows} == expected
    for r in rows:
        stretch = texts[r.doc_id].lower()[max(r.start - r.edits, 0) : r.end]
        assert fewest_edits(items[r.item_id], stretch) == r.edits


def test_items_and_quotes_of_any_length(spark):
    rng = random.Random(21)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n // 5))[:n]
    items = {i: prose(n) for i, n in enumerate([10, 15, 27, 39, 40, 75, 150, 240, 241, 300, 700, 2000])}
    texts = {}
    for i, item in items.items():
        texts[100 + i] = f"{prose(200)} ({item.upper()}). {prose(100)}"
        if len(item) < 40:
            texts[200 + i] = f"{prose(200)} {item}x {prose(100)}"  # not between word boundaries
        if len(item) > 240:
            for k in range(8):
                a = rng.randrange(len(item) - 120)
                texts[1000 + 100 * k + i] = f"{prose(90)} {item[a : a + 120]} {prose(90)}"
        texts[300 + i] = prose(900)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_passages(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()}
    assert found == {(d, d % 100) for d in texts if d < 200 or d >= 1000}


@pytest.mark.parametrize("empty", ["docs", "benchmark"])
def test_empty_tables(spark, empty):
    docs = spark.createDataFrame([] if empty == "docs" else [(1, "a" * 99)], "doc_id long, text string")
    bench = spark.createDataFrame([] if empty == "benchmark" else [(1, "b" * 99)], "item_id long, text string")
    assert benchmark_passages(docs, bench).collect() == []
