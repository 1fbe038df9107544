"""Removal of byte strings that occur more than once in a corpus.

A depth-limited radix sort of all suffixes.  Only the first ``threshold`` bytes
of a suffix matter, so sorting stops there, and two suffixes that still share a
group then start equal windows.  Passes go from coarse to fine and each drops
the groups that hold one row:

1. A window's first digit is its *anchor*, the piece of ``PIECE`` bytes with the
   smallest hash in it, and its place in the window.  Equal windows have equal
   anchors, so neighbouring suffixes travel together as one row (a *block* of up
   to ``BLOCK`` starts), keyed by the bytes that all of them share.
2. Blocks whose key repeats are split by all bytes that they span.  Where all
   rows of a key agree, all of their windows are repeated.
3. The rest, at the edges of repeated passages, is split into single windows.

Keys are 64-bit hashes, and a window counts as repeated only where two
independent ones agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmask.llm.common import byte_arrays, document_key, mixed, stored

PIECE = 32
BLOCK = 64
# Windows handled at once; longer texts go through in overlapping parts.
PART = 1 << 19
_LOW = np.uint64((1 << 20) - 1)
_BASE = 0x9E3779B97F4A7C15


class RollingHash:
    """Hashes of all substrings of up to ``size`` bytes from prefix sums."""

    def __init__(self, size: int):
        codes = np.random.default_rng(20240611).integers(0, 2**63, 256, dtype=np.uint64)
        self.codes = codes * np.uint64(2) + np.uint64(1)
        self.powers = self._powers(_BASE, size)
        self.inverses = self._powers(pow(_BASE, -1, 2**64), size)

    @staticmethod
    def _powers(base: int, size: int) -> np.ndarray:
        out = np.full(size + 1, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[: len(data)], out=sums[1:], dtype=np.uint64)
        return sums

    def between(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts])


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values, by doubling."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def blocks_of(data: np.ndarray, threshold: int, piece: int, roll: RollingHash) -> tuple[np.ndarray, ...]:
    """First and last window start, shared-bytes key and spanned-bytes key of each block."""
    sums = roll.prefixes(data)
    places = np.arange(len(data) - piece + 1)
    pieces = roll.between(sums, places, places + piece)
    packed = (pieces & ~_LOW) | places.astype(np.uint64)
    anchor = (smallest_in_window(packed, threshold - piece + 1) & _LOW).astype(np.int64)
    # Blocks are aligned to the anchor, so that equal windows fall into equal blocks.
    number = (anchor - np.arange(len(anchor))) // BLOCK
    first = np.flatnonzero(np.r_[True, (np.diff(anchor) != 0) | (np.diff(number) != 0)])
    last = np.r_[first[1:], len(anchor)] - 1
    anchor, number = anchor[first], number[first]
    # Bytes that every window of a full block has, whichever of its windows exist here.
    shared_from = anchor - number * BLOCK
    shared_to = shared_from - BLOCK + 1 + threshold
    key = roll.between(sums, shared_from, shared_to) ^ mixed(pieces[anchor] + number.astype(np.uint64))
    spanned = roll.between(sums, first, last + threshold) + (anchor - first).astype(np.uint64)
    return first, last, key, spanned


def _scan(threshold: int, keys_only: bool):
    piece = min(PIECE, threshold - BLOCK)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll = RollingHash(PART + threshold)
        for batch in batches:
            found: list[tuple[np.ndarray, ...]] = []
            for doc, data in zip(batch.column(0).to_pylist(), byte_arrays(batch.column(1)), strict=True):
                for at in range(0, len(data) - threshold + 1, PART):
                    first, last, key, spanned = blocks_of(data[at : at + PART + threshold - 1], threshold, piece, roll)
                    found.append((np.full(len(first), doc), first + at, last + at, key, spanned))
            if not found:
                continue
            doc, first, last, key, spanned = (np.concatenate(x) for x in zip(*found, strict=True))
            columns = {"key": key.view(np.int64), "spanned": spanned.view(np.int64)}
            if not keys_only:
                columns |= {"doc_id": doc, "first": first, "n": (last - first + 1).astype(np.int16)}
            yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})

    return run


def _windows(threshold: int):
    """The single windows of the blocks listed with each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll = RollingHash(BLOCK + threshold)
        for batch in batches:
            out: dict[str, list] = {"key": [], "window": [], "doc_id": [], "start": [], "alone": []}
            rows = zip(batch.column("doc_id").to_pylist(), byte_arrays(batch.column("text")),
                       batch.column("blocks").to_pylist(), strict=True)
            for doc, data, blocks in rows:
                for b in blocks:
                    starts = np.arange(b["n"])
                    sums = roll.prefixes(data[b["first"] : b["first"] + b["n"] + threshold - 1])
                    out["window"].append(roll.between(sums, starts, starts + threshold).view(np.int64))
                    out["start"].append(starts + b["first"])
                    out["key"].append(np.full(b["n"], b["key"]))
                    out["doc_id"].append(np.full(b["n"], doc))
                    out["alone"].append(np.full(b["n"], b["alone"]))
            if out["key"]:
                yield pa.RecordBatch.from_pydict({k: pa.array(np.concatenate(v)) for k, v in out.items()})

    return run


def covered_runs(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that the half-open ranges cover together."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.r_[True, starts[1:] > reach[:-1]]
    return starts[new], reach[np.r_[new[1:], True]]


def _cut(threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            ids, ranges = batch.column("doc_id").to_pylist(), batch.column("ranges").to_pylist()
            for doc, data, found in zip(ids, byte_arrays(batch.column("text")), ranges, strict=True):
                digest, at, removed, spans = hashlib.sha256(), 0, 0, []
                if found:
                    first = np.array([x["first"] for x in found])
                    n = np.array([x["n"] for x in found])
                    spans = list(zip(*(x.tolist() for x in covered_runs(first, first + n - 1 + threshold)), strict=True))
                for a, b in spans:
                    digest.update(data[at:a])
                    at, removed = b, removed + b - a
                digest.update(data[at:])
                rows.append({"doc_id": doc, "n_bytes": len(data), "n_removed": removed, "n_spans": len(spans),
                             "kept_sha256": digest.hexdigest(), "spans": [{"start": a, "end": b} for a, b in spans]})
            yield pa.RecordBatch.from_pylist(rows, schema=_CUT_ARROW)

    return run


_CUT_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
    ("kept_sha256", pa.string()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])
_CUT_SCHEMA = ("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
               "spans array<struct<start: long, end: long>>")


def repeated_spans(docs: DataFrame, threshold: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, the byte ranges covered by strings that start elsewhere too.

    A range is removed where it lies in a string of ``threshold`` bytes (at
    least 100) that also starts at another place of the corpus, in the same
    document or another; overlapping places count.  Matches never cross
    documents.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``,
    ``kept_sha256`` (of the bytes left) and ``spans`` (half-open byte ranges).

    A null text counts as empty and gives a row without spans, as do texts
    shorter than the threshold.  Every row is a document of its own, so a repeated row
    repeats the other; rows with the same id must have the same text.  Rows without
    id are known by their text.  An empty table gives an empty result.  Other columns are ignored.
    """
    if threshold < 100:
        raise ValueError("threshold must be 100 bytes or more")
    docs = docs.select(document_key(id_col, text_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.col(id_col).cast("long").alias("id"))
    keys = docs.mapInArrow(_scan(threshold, True), "key long, spanned long")
    repeated = (
        keys.groupBy("key").agg(F.count("*").alias("rows"), F.min("spanned").alias("low"), F.max("spanned").alias("high"))
        .where("rows > 1").select("key", (F.col("low") != F.col("high")).alias("differ"))
    )
    blocks = docs.mapInArrow(_scan(threshold, False), "key long, spanned long, doc_id long, first long, n short")
    blocks = stored(blocks.join(repeated, "key"), "repeated-blocks")
    whole = blocks.where("not differ").select("doc_id", "first", "n")

    # Where rows of a key differ: equal rows repeat each other, and one of them
    # stands for all when their windows are held against those of the others.
    edges = blocks.where("differ")
    kinds = edges.groupBy("key", "spanned").agg(
        F.count("*").alias("rows"), F.min(F.struct("doc_id", "first")).alias("chosen"))
    edges = edges.join(kinds, ["key", "spanned"])
    equal = edges.where("rows > 1").select("doc_id", "first", "n")
    listed = (
        edges.where(F.struct("doc_id", "first") == F.col("chosen")).groupBy("doc_id")
        .agg(F.collect_list(F.struct("key", "first", "n", (F.col("rows") == 1).alias("alone"))).alias("blocks"))
    )
    windows = docs.join(listed, "doc_id").select("doc_id", "text", "blocks").mapInArrow(
        _windows(threshold), "key long, window long, doc_id long, start long, alone boolean")
    again = windows.groupBy("key", "window").agg(F.count("*").alias("rows")).where("rows > 1")
    single = windows.where("alone").join(again, ["key", "window"], "left_semi").select(
        "doc_id", F.col("start").alias("first"), F.lit(1).cast("short").alias("n"))

    ranges = (
        whole.unionByName(equal).unionByName(single)
        .groupBy("doc_id").agg(F.collect_list(F.struct("first", "n")).alias("ranges"))
    )
    return docs.join(ranges, "doc_id", "left").select(F.col("id").alias("doc_id"), "text", "ranges").mapInArrow(_cut(threshold), _CUT_SCHEMA)
