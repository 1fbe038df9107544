import hashlib
import random

from postmask.llm.suffix_dedup import repeated_spans


def brute_force(texts: dict[int, str | None], threshold: int) -> dict[int, tuple]:
    data = {k: (t or "").encode() for k, t in texts.items()}
    seen: dict[bytes, list] = {}
    for k, b in data.items():
        for i in range(len(b) - threshold + 1):
            seen.setdefault(b[i : i + threshold], []).append((k, i))
    gone = {k: [False] * len(b) for k, b in data.items()}
    for places in seen.values():
        for k, i in places if len(places) > 1 else []:
            gone[k][i : i + threshold] = [True] * threshold
    out = {}
    for k, b in data.items():
        spans = sum(g and not (i and gone[k][i - 1]) for i, g in enumerate(gone[k]))
        kept = bytes(x for x, g in zip(b, gone[k], strict=True) if not g)
        out[k] = (len(b), sum(gone[k]), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_matches_brute_force(spark):
    rng = random.Random(5)
    words = ["stone", "ríver", "cloud", "of", "the", "ash", "ember", "日本"]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n)) + str(rng.random())
    passage = prose(60)
    texts: dict[int, str | None] = {0: None, 1: "", 2: "short", 3: "a" * 500, 4: "ab" * 130, 5: passage, 6: passage}
    for i in range(7, 60):
        cut, n = rng.randrange(len(passage)), rng.randrange(80, 160)
        texts[i] = prose(rng.randrange(40)) + passage[cut : cut + n] + prose(rng.randrange(40))
    texts[60] = texts[20] + "x" + texts[21]
    texts[61] = texts[60][:90] + "!" + texts[60][91:]
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, first int").repartition(5)
    rows = repeated_spans(docs, threshold=120).collect()
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows}
    assert len(rows) == len(texts)
    assert found == brute_force(texts, 120)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_spans(docs).collect() == []


def test_rows_without_id_and_repeated_rows(spark):
    rng = random.Random(3)
    prose = lambda: " ".join(str(rng.random()) for _ in range(30))
    shared = prose()
    texts = [(1, prose() + shared), (None, shared + prose()), (2, prose()), (3, prose()), (3, None), (None, prose()), (None, None)]
    texts[4] = texts[3]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    found = sorted((r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeated_spans(docs, threshold=200).collect())
    expected = brute_force(dict(enumerate(t for _, t in texts)), 200)
    assert found == sorted((key or 0, *expected[i]) for i, (key, _) in enumerate(texts))
    assert {r[2] for r in found if r[0] == 3} == {len(texts[3][1])}
