"""Near-duplicate documents by SimHash and a join of binary tries.

A fingerprint has a bit for each of 64 votes of the document's word shingles.
Documents whose fingerprints differ in few bits are near duplicates.

The join walks two cursors down a binary trie of the distinct fingerprints.  A
pair of nodes carries the number of bits in which their paths differ, and is
dropped once that exceeds the allowed distance.  Of ``distance + 1`` runs of
bits at least one is equal in any two near fingerprints, so the trie is built
once for each run, with that run on top: both cursors go down it together, and
each subtree below it is a separate piece of work that Spark can place anywhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmask.llm.common import byte_arrays, stored
from postmask.llm.components import component_ids

BITS = 64
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
# Pairs of trie nodes walked at once, which bounds memory.
_FRONTIER = 1 << 18
# Shingles whose votes are added up at once.
_VOTES = 1 << 16


def simhash(text: bytes, shingle: int) -> int:
    """The fingerprint of a text: bit i is set if over half of its shingles' hashes set it."""
    words = _WORD.findall(text.lower())
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(len(words) - shingle + 1, 1)
    starts = np.r_[0, ends[:-1] + 1][:n].tolist()
    ends = ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], 42) for a, b in zip(starts, ends, strict=True)), np.uint64, n)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, n, _VOTES):
        part = hashes[at : at + _VOTES].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > n, bitorder="little").tobytes(), "little")


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(t.tobytes(), shingle) for t in byte_arrays(batch.column(1))), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return run


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed long) of every document."""
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return docs.mapInArrow(_fingerprints(shingle), "doc_id long, fingerprint long")


def _bit_runs(distance: int) -> list[tuple[int, int]]:
    """Offset and width of the ``distance + 1`` runs of bits."""
    edges = np.linspace(0, BITS, distance + 2).round().astype(int).tolist()
    return [(a, b - a) for a, b in zip(edges[:-1], edges[1:], strict=True)]


class _Forest:
    """Union-find over positions, flattened after each batch of links."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.root[a], self.root[b]
            apart = a != b
            if not apart.any():
                return
            a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
            np.minimum.at(self.root, a, b)
            while (flat := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = flat


def trie_join(values: np.ndarray, top: int, distance: int) -> np.ndarray:
    """For sorted distinct ``values``, the position each is tied to.

    Two values are tied, directly or through others, where they agree in the
    ``top`` highest bits and a chain of values, each within ``distance`` bits of
    the next, joins them.  A trie node is a run of the sorted values.
    """
    forest = _Forest(len(values))
    heads = values >> np.uint64(BITS - top)
    new = np.flatnonzero(np.r_[True, heads[1:] != heads[:-1]])
    ends = np.r_[new[1:], len(values)]
    keep = ends - new > 1
    new, ends = new[keep], ends[keep]
    stack = [(top, new, ends, new, ends, np.zeros(len(new), np.int64))]
    while stack:
        depth, a0, a1, b0, b1, cost = stack.pop()
        if len(a0) > _FRONTIER:
            for part in np.array_split(np.arange(len(a0)), len(a0) // _FRONTIER + 1):
                stack.append((depth, a0[part], a1[part], b0[part], b1[part], cost[part]))
            continue
        # Pairs of single values are compared at once instead of bit by bit.
        leaf = (a1 - a0 == 1) & (b1 - b0 == 1)
        if leaf.any():
            a, b = a0[leaf], b0[leaf]
            near = np.bitwise_count(values[a] ^ values[b]) <= distance
            forest.link(a[near], b[near])
            a0, a1, b0, b1, cost = (x[~leaf] for x in (a0, a1, b0, b1, cost))
        if len(a0) == 0 or depth == BITS:
            continue
        # Pairs of nodes whose values are all tied to each other have nothing to add.
        root = forest.root
        changes = np.r_[0, np.cumsum(root[1:] != root[:-1])]
        open_ = (changes[a0] != changes[a1 - 1]) | (changes[b0] != changes[b1 - 1]) | (root[a0] != root[b0])
        a0, a1, b0, b1, cost = (x[open_] for x in (a0, a1, b0, b1, cost))
        bit = np.uint64(BITS - 1 - depth)
        ones = np.r_[0, np.cumsum((values >> bit) & np.uint64(1))].astype(np.int64)
        # Within a node the zero branch comes first.
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = (a0 == b0) & (a1 == b1)
        pairs = [(a0, am, b0, bm, cost, None), (am, a1, bm, b1, cost, None), (a0, am, bm, b1, cost + 1, None),
                 (am, a1, b0, bm, cost + 1, ~same)]
        parts = []
        for x0, x1, y0, y1, c, which in pairs:
            ok = (x1 > x0) & (y1 > y0) & (c <= distance) & ~((x0 == y0) & (x1 - x0 == 1) & (y1 - y0 == 1))
            ok = ok if which is None else ok & which
            parts.append((x0[ok], x1[ok], y0[ok], y1[ok], c[ok]))
        stack.append((depth + 1, *(np.concatenate(x) for x in zip(*parts, strict=True))))
    return forest.root


def _near_links(distance: int):
    """Links that join what is near within each subtree: one for each value at most."""
    runs = _bit_runs(distance)

    def rows(run: int, values: np.ndarray) -> pa.RecordBatch:
        offset, width = runs[run]
        values = np.sort(values)
        root = trie_join(values, width, distance)
        tied = np.flatnonzero(root != np.arange(len(root)))
        turn = lambda x: _rotated(x, BITS - offset).view(np.int64)
        return pa.RecordBatch.from_pydict({"a": turn(values[tied]), "b": turn(values[root[tied]])})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by run and value; subtrees are joined once they are complete.
        held: list[np.ndarray] = []
        at = None
        for batch in batches:
            numbers, values = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            values = values ^ np.uint64(1 << 63)
            for run in np.unique(numbers).tolist():
                part = values[numbers == run]
                if run != at and held:
                    yield rows(at, np.concatenate(held))
                    held = []
                at = run
                tops = part >> np.uint64(BITS - runs[run][1])
                done = int(np.searchsorted(tops, tops[-1]))
                if done or (held and held[-1][-1] >> np.uint64(BITS - runs[run][1]) != tops[0]):
                    yield rows(run, np.concatenate([*held, part[:done]]))
                    held = []
                held.append(part[done:])
        if held:
            yield rows(at, np.concatenate(held))

    return join


def _rotated(x: np.ndarray, by: int) -> np.ndarray:
    by %= BITS
    return x if by == 0 else (x << np.uint64(by)) | (x >> np.uint64(BITS - by))


def near_fingerprint_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all near ones.

    Not every near pair is listed: within a subtree, links form a forest, so a
    large group of near copies gives as many rows as it has fingerprints.
    """
    copies = []
    for i, (offset, width) in enumerate(_bit_runs(distance)):
        turned = F.col("fingerprint") if offset == 0 else F.shiftleft("fingerprint", offset).bitwiseOR(
            F.shiftrightunsigned("fingerprint", BITS - offset))
        copies.append(F.struct(F.lit(i).alias("run"), turned.alias("turned"),
                               F.shiftrightunsigned(turned, BITS - width).alias("top")))
    rows = prints.select("fingerprint").distinct().select(F.explode(F.array(*copies)).alias("x")).select("x.*")
    # The sign bit is flipped so that signed order equals the order of the bits.
    rows = rows.repartition("run", "top").select("run", F.col("turned").bitwiseXOR(F.lit(-(2**63))).alias("turned"))
    return rows.sortWithinPartitions("run", "turned").mapInArrow(_near_links(distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its fingerprint and the group of near duplicates it is in.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``: the smallest document id that a chain of fingerprints, each
    within ``distance`` bits of the next, leads to.  A null, empty or white text
    has fingerprint zero and is linked like any other.  Equal fingerprints are
    joined once however many documents share them.  ``id_col`` must be a unique
    integer; other columns are ignored; an empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    groups = component_ids(near_fingerprint_links(prints, distance)).select(
        F.col("node").alias("fingerprint"), F.col("component").alias("group"))
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(groups, "fingerprint", "left")
    classes = classes.select("fingerprint", "first", F.coalesce("group", "fingerprint").alias("group"))
    lowest = classes.groupBy("group").agg(F.min("first").alias("component_id"))
    classes = classes.join(lowest, "group").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
