import random
import re

from postmask.llm.licenses import NOTICES, PHRASES, license_scan


def plain(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = []
    for phrase, label in PHRASES.items():
        p = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(p)] == p]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({x for _, x in places})))


def test_phrases_match_brute_force(spark):
    rng = random.Random(3)
    parts = ["GNU", "general", "public", "license", "apache", "cc", "by", "MIT", "cc by", "mit-license", "Éa", "x1", "日本", "\x00", ".\n"]
    texts = {i: " ".join(rng.choice(parts) for _ in range(rng.randrange(40))) for i in range(400)}
    texts |= {1000: None, 1001: "", 1002: "cc", 1003: "cc by " * 3000}
    docs = spark.createDataFrame([(k, t, 5) for k, t in texts.items()], "doc_id long, text string, votes int")
    rows = license_scan(docs).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: tuple(r[1:6]) for r in rows} == {k: plain(t) for k, t in texts.items()}
    assert all((r.score == 1) == (r.n_base > 0) for r in rows if r.labels == r.base_labels)
    assert license_scan(docs.limit(0)).collect() == []


def test_notices_with_small_changes(spark):
    rows = []
    for i, (notice, _) in enumerate(NOTICES.items()):
        words = notice.split()
        middle = len(words) // 2
        rows += [(3 * i, f"Some text. {notice.title()}, and more."),
                 (3 * i + 1, " ".join([*words[:middle], "indeed", *words[middle:]])),
                 (3 * i + 2, " ".join(words[: len(words) // 2]))]
    found = {r.doc_id: r for r in license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, label in enumerate(NOTICES.values()):
        assert label in found[3 * i].labels.split(",") and found[3 * i].score == 1
        assert label in found[3 * i + 1].labels.split(",")
        assert found[3 * i + 2].labels == found[3 * i + 2].base_labels


def test_repeated_and_shuffled_words_are_no_notice(spark):
    rng = random.Random(6)
    rows = [(0, "free software " * 16), (1, "this is free software. " * 40), (2, "terms of the " * 30)]
    for i, notice in enumerate(NOTICES):
        words = notice.split()
        pairs = [" ".join(words[j : j + 2]) for j in range(len(words) - 1)]
        rows += [(10 + i, " ".join(reversed(pairs))), (30 + i, " ".join(rng.choices(pairs[: len(pairs) // 2], k=60)))]
    found = license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r for r in found if r.labels != r.base_labels] == []
