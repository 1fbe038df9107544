"""Finding benchmark passages in a corpus, small edits included.

By the q-gram lemma, a passage of m bytes that occurs with at most e edits shares
at least ``m - q + 1 - e * q`` of its q-grams with the text, all within e diagonals
(place in the text minus place in the passage).  Shared q-grams are counted in
overlapping bands of diagonals; only bands that reach the bound are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmask.llm.common import byte_arrays

Q = 8
# Passages that one pass over the corpus looks for, in bytes; more take more passes.
BLOCK_BYTES = 8 << 20
# Text searched at once.
PART = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Bytes of words: digits, letters and anything beyond ASCII.
_IN_WORD = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


class Passage(NamedTuple):
    """What is looked for: lower-cased bytes, how many edits they may have, and whether
    they must stand between word boundaries."""

    data: bytes
    edits: int
    bounded: bool


def grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    if len(data) < Q:
        return np.empty(0, np.uint64)
    return np.ndarray(len(data) - Q + 1, "<u8", np.ascontiguousarray(data), strides=(1,)).copy()


def banded_distance(passage: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int]:
    """Fewest edits that turn ``passage`` into a stretch of ``text``, and where that ends.

    ``text`` begins ``most`` bytes before the expected place, and only the band of
    alignments that drift from it by ``most`` is looked at (twice that, seen from
    the start of ``text``).  Gives ``most + 1`` where there is none within the budget.
    """
    exact = text.tobytes().find(passage.tobytes())
    if exact >= 0:
        return 0, exact + len(passage)
    width = 2 * most + 1
    steps = np.arange(width)
    padded = np.full(max(len(text), len(passage) + width), 256, np.int16)
    padded[: len(text)] = text
    row = np.zeros(width + 1, np.int64)  # starting anywhere in the band is free
    row[width] = most + 1
    for i, byte in enumerate(passage.tolist()):
        change = row[:width] + (padded[i : i + width] != byte)
        change = np.minimum(change, row[1:] + 1)
        change -= steps
        np.minimum.accumulate(change, out=change)
        np.add(change, steps, out=row[:width])
        if i % 16 == 15 and row[:width].min() > most:
            return most + 1, 0
    row = row[:width]
    best = int(row.argmin())
    return int(row[best]), min(len(passage) + best, len(text))


class PassageFinder:
    """Looks for passages in texts."""

    def __init__(self, passages: list[Passage]):
        self.passages = [np.frombuffer(p.data, np.uint8) for p in passages]
        self.bounded = [p.bounded for p in passages]
        self.lengths = np.array([len(p) for p in self.passages])
        self.most = np.array([p.edits for p in passages], np.int64)
        self.needed = np.maximum(self.lengths - Q + 1 - self.most * Q, 1)
        codes = [grams(p) for p in self.passages]
        code = np.concatenate(codes)
        owner = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        place = np.concatenate([np.arange(len(c)) for c in codes])
        order = np.argsort(code, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.codes, self.first, self.count = np.unique(code[order], return_index=True, return_counts=True)
        self.shift = np.uint64(64 - max(int(len(self.codes)).bit_length() + 5, 16))
        self.seen = np.zeros(1 << (64 - int(self.shift)), bool)
        self.seen[(self.codes * _MULTIPLIER) >> self.shift] = True

    def bands(self, data: np.ndarray) -> Iterator[tuple[int, int]]:
        """Passage and lowest diagonal of every band that has enough shared q-grams."""
        text = grams(data)
        at = np.flatnonzero(self.seen[(text * _MULTIPLIER) >> self.shift])
        found = np.minimum(np.searchsorted(self.codes, text[at]), len(self.codes) - 1)
        real = self.codes[found] == text[at]
        at, found = at[real], found[real]
        if not len(at):
            return
        n = self.count[found]
        # All places of each shared q-gram.
        entry = np.arange(n.sum()) + np.repeat(self.first[found] - np.r_[0, np.cumsum(n)[:-1]], n)
        owner = self.owner[entry]
        diagonal = np.repeat(at, n) - self.place[entry] + self.lengths[owner]
        width = self.most[owner] + 1
        cells, votes = np.unique((owner << 40) | (diagonal // width), return_counts=True)
        # A band is two cells, so any `most + 1` diagonals lie in one.
        follows = np.r_[cells[1:] == cells[:-1] + 1, False]
        both = votes + np.where(follows, np.r_[votes[1:], 0], 0)
        enough = both >= self.needed[cells >> 40]
        # Of neighbouring bands that overlap, the one with most votes is aligned first.
        for cell in cells[enough].tolist():
            passage = cell >> 40
            yield passage, (cell & (1 << 40) - 1) * int(self.most[passage] + 1) - int(self.lengths[passage])

    def find(self, data: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Passage, start, end and edits of every occurrence within the edit budget."""
        data, out = _LOWER[data], []
        longest = int(self.lengths.max() * 2)
        for start in range(0, max(len(data), 1), PART):
            part = data[start : start + PART + longest]
            hits: dict[tuple[int, int], tuple[int, int, int, int]] = {}
            for passage, diagonal in self.bands(part):
                # The band's diagonals span twice the budget, and each alignment may drift by it.
                reach = 2 * int(self.most[passage]) + 1
                begin = max(diagonal - int(self.most[passage]), 0)
                stretch = part[begin : diagonal + int(self.lengths[passage]) + 2 * reach]
                edits, end = banded_distance(self.passages[passage], stretch, reach)
                if edits <= self.most[passage]:
                    end += start + begin
                    if self.bounded[passage] and _cuts_word(data, end - int(self.lengths[passage]), end):
                        continue
                    hit = (passage, max(end - int(self.lengths[passage]), 0), end, edits)
                    key = (passage, end)
                    hits[key] = min(hits.get(key, hit), hit, key=lambda x: x[3])
            out += hits.values()
        return sorted(set(out))


def _cuts_word(data: np.ndarray, start: int, end: int) -> bool:
    """Whether a stretch begins or ends inside a word."""
    edges = [(i - 1, i) for i in (start, end) if 0 < i < len(data)]
    return any(_IN_WORD[data[a]] and _IN_WORD[data[b]] for a, b in edges)


def passages_of(text: str, length: int, shortest: int, edits: float, quote: int) -> list[Passage]:
    """The overlapping passages that an item is searched by; see :func:`benchmark_passages`."""
    data = _LOWER[np.frombuffer(text.encode(), np.uint8)].tobytes()
    if len(data) < Q:
        return []
    if len(data) < shortest:
        return [Passage(data, 0, True)]

    def windows(size: int, most: int) -> list[Passage]:
        last = max(len(data) - size, 0)
        return [Passage(data[a : a + size], most, False) for a in sorted({*range(0, last + 1, size // 2), last})]

    quotes = windows(quote, 0) if len(data) > length else []
    return windows(length, int(min(length, len(data)) * edits)) + quotes


def _search(items: list[tuple[int, str]], *how):
    pairs = [(item, p) for item, text in items for p in dict.fromkeys(passages_of(text, *how))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PassageFinder([p for _, p in pairs])
        for batch in batches:
            rows = []
            for doc, data in zip(batch.column(0).to_pylist(), byte_arrays(batch.column(1)), strict=True):
                rows += [(doc, pairs[p][0], a, b, e) for p, a, b, e in finder.find(data)]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "item_id", "start", "end", "edits"])

    return run if pairs else None


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, edits: float = 0.1, length: int = 240, shortest: int = 40,
                       quote: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every place where a document holds a passage of a benchmark item.

    Returns ``doc_id``, ``item_id``, ``start`` and ``end`` (bytes in the UTF-8 text;
    the start is exact to within the edits) and ``edits``.  An item is searched
    whole if it has up to ``length`` bytes, else by overlapping passages of that
    length, so that part of a long item is found too.  Up to ``edits`` of a passage's
    bytes may be changed, added or missing; the case of A-Z doesn't matter.  Unchanged
    quotes from such an item are found from one and a half times ``quote`` bytes on.

    Items under ``shortest`` bytes would match by chance if edits were allowed; they
    are found where they stand unchanged between word boundaries.  Items under eight
    bytes, a word or so, say nothing about where a text is from and aren't
    searched, nor are null ones; null and empty documents hold nothing.  Repeated items give
    repeated rows of one id only once.  The benchmark is searched in blocks of a
    fixed size, each in its own pass over the documents, so it may be of any size.
    Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).dropna().distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    schema = "doc_id long, item_id long, start long, end long, edits long"
    found = docs.sparkSession.createDataFrame([], schema)
    for i in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).orderBy("item_id", "text").collect()
        search = _search([tuple(r) for r in rows], length, shortest, edits, quote)
        if search:
            found = found.unionByName(docs.mapInArrow(search, schema))
    return found if blocks == 1 else found.distinct()
