import random
import re

import numpy as np
import xxhash

from postmask.llm.components import component_ids
from postmask.llm.simhash import near_duplicates, near_fingerprint_links, trie_join


def lowest_reachable(nodes, linked) -> dict:
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [words[i : i + 4] for i in range(len(words) - 3)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) * 2 > len(hashes))


def near(values, distance=4):
    return [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= distance]


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (300, 301), (301, 300)]
    rng.shuffle(links)
    rows = component_ids(spark.createDataFrame(links, "a long, b long")).collect()
    found = {r.node: r.component for r in rows}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert found == lowest_reachable(nodes, [x for x in links if x[0] != x[1]])
    assert len(rows) == len(found)


def test_no_links(spark):
    assert component_ids(spark.createDataFrame([], "a long, b long")).collect() == []


def clustered(rng, n):
    values = set()
    while len(values) < n:
        x = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 9)):
            values.add(x)
            for _ in range(rng.randrange(1, 6)):
                x ^= 1 << rng.randrange(64)
    return sorted(values)


def test_trie_join_links_what_is_near():
    rng = random.Random(2)
    values = [v >> 8 for v in clustered(rng, 400)]
    values = sorted(set(values))
    root = trie_join(np.array(values, np.uint64), 8, 4)
    expected = lowest_reachable(values, near(values))
    assert [values[r] for r in root] == [expected[v] for v in values]


def test_links_connect_all_near_fingerprints(spark):
    values = clustered(random.Random(3), 500) + [0, 1, 2**63, 2**64 - 1]
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = [(r.a % 2**64, r.b % 2**64) for r in near_fingerprint_links(prints).collect()]
    assert lowest_reachable(values, links) == lowest_reachable(values, near(values))


def test_documents(spark):
    rng = random.Random(4)
    texts = {10: None, 11: "", 12: " \t\n", 13: "One", 14: "one", 15: "three small WORDS", 16: "Ä b ü d e"}
    for i in range(20, 60):
        base = [rng.choice("stone river cloud ash ember Vale".split()) + str(rng.randrange(50)) for _ in range(200)]
        texts[i] = " ".join(base)
        base[rng.randrange(200)] = "changed"
        texts[i + 100] = "  ".join(base)
    docs = spark.createDataFrame([(k, "x", v) for k, v in texts.items()], "doc_id long, fingerprint string, text string")
    rows = near_duplicates(docs).collect()
    prints = {k: plain_fingerprint(t) for k, t in texts.items()}
    assert {r.doc_id: r.fingerprint for r in rows} == {k: f"{v:016x}" for k, v in prints.items()}
    links = [(a, b) for a in texts for b in texts if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {r.doc_id: r.component_id for r in rows} == lowest_reachable(texts, links)
    assert near_duplicates(docs.limit(0)).collect() == []
