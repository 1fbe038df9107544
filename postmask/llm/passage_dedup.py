"""Passages that occur in several documents, nearly or exactly.

A passage is taken as its word shingles.  A changed, added or missing word breaks
only the few shingles around it, so two similar passages share a run of equal
shingles whose least length follows from the similarity.  Every run of that length
has an *anchor*, its smallest shingle, and what stands beside the anchor is the key
by which documents meet.

Passages that are equal but for a few shingles at their ends also share the hash of
all that lies between, which links them without a look at the texts.  Other
documents are compared, shingle by shingle, with the first that has their key.  Where
that one differs from some of them, those may still share a passage with each other:
they meet by what stands on both sides of a single changed, added or missing word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmask.llm.common import byte_arrays, document_key, mixed, stored
from postmask.llm.components import component_ids
from postmask.llm.suffix_dedup import RollingHash, smallest_in_window

# Bytes of text and shingles handled at once.
PART = 1 << 19
_LOW = np.uint64((1 << 20) - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[65:91] += 32
_WHITE = np.zeros(256, bool)
_WHITE[[32, *range(9, 14)]] = True


def shingles(data: np.ndarray, words: int, roll: RollingHash) -> np.ndarray:
    """A 64-bit hash of every run of ``words`` words; A-Z count as lower case."""
    data = _LETTERS[data]
    inside = np.r_[False, ~_WHITE[data], False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    # Prefix sums start anew with each part of the text; a longer word counts by its first bytes there.
    for at in range(0, len(data), PART):
        own = slice(*np.searchsorted(starts, [at, at + PART]))
        sums = roll.prefixes(data[at : at + 2 * PART])
        hashes[own] = roll.between(sums, starts[own] - at, np.minimum(ends[own] - at, len(sums) - 1))
    n = max(len(hashes) - words + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(words):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    return mixed(out)


def least_common(length: int, similarity: float) -> int:
    """Shingles that two similar stretches of ``length`` have in common at least."""
    return math.ceil(2 * similarity / (1 + similarity) * length - 1e-9)


def least_run(length: int, shingle: int, similarity: float) -> int:
    """Neighbouring shingles that two similar stretches of ``length`` share at least.

    Each place where one departs from the other costs ``shingle - 1`` shingles or more.
    """
    common = least_common(length, similarity)
    return math.ceil(common / ((length - common) // max(shingle - 1, 1) + 1))


def passage_keys(tokens: np.ndarray, length: int, run: int, common: int, roll: RollingHash) -> tuple[np.ndarray, ...]:
    """Key, place and hash of the equal passage of each anchor; the hash is 0 where there is none.

    Stretches of ``length`` shingles with the same anchor are taken together as far as
    they have ``common`` shingles in common, and the hash covers those.
    """
    reach, block = run // 2, length - common + 1
    out: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for at in range(0, len(tokens) - length + 1, PART):
        part = tokens[at : at + PART + length - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * roll.powers[: len(part)], out=sums[1:], dtype=np.uint64)
        packed = (part & ~_LOW) | np.arange(len(part), dtype=np.uint64)
        anchors = (smallest_in_window(packed, run) & _LOW).astype(np.int64)
        anchors = anchors[np.r_[True, np.diff(anchors) != 0]]

        # Stretches are counted from their anchor, so that equal ones are taken together alike.
        anchor = (smallest_in_window(packed, length) & _LOW).astype(np.int64)
        number = (anchor - np.arange(len(anchor))) // block
        new = np.r_[True, (np.diff(anchor) != 0) | (np.diff(number) != 0)]
        anchor, start = anchor[new], (anchor - number * block)[new]
        equal = roll.between(sums, start, start + common) | np.uint64(1)
        # An anchor's key is what follows it or what precedes it; a run has one of the two.
        follows = start + common - anchor > reach
        for own, first, last, places in (
            (follows, 0, reach + 1, anchors[anchors + reach < len(part)]),
            (~follows, -reach, 1, anchors[anchors >= reach]),
        ):
            bare = places[~np.isin(places, anchor[own])]
            places = np.r_[anchor[own], bare]
            key = roll.between(sums, places + first, places + last) ^ np.uint64(last)
            out.append((key, places + at, np.r_[equal[own], np.zeros(len(bare), np.uint64)]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def near_passage(a: np.ndarray, b: np.ndarray, length: int, similarity: float) -> bool:
    """Whether a stretch of ``length`` shingles of ``a`` has a similar one in ``b`` (Jaccard)."""
    if len(a) < length or len(b) < length:
        return False
    common = np.isin(a, b)
    counts = np.cumsum(np.r_[0, common])
    counts = counts[length:] - counts[:-length]
    needed = 2 * similarity / (1 + similarity) * length - 1
    there = {x: i for i, x in enumerate(b.tolist())}
    for i in sorted(np.flatnonzero(counts >= needed).tolist(), key=lambda i: -counts[i]):
        shifts = [there[x] - k for k, x in enumerate(a[i : i + length].tolist()) if x in there]
        at = min(max(sorted(shifts)[len(shifts) // 2], 0), len(b) - length)
        one, two = set(a[i : i + length].tolist()), set(b[at : at + length].tolist())
        if len(one & two) >= similarity * len(one | two):
            return True
    return False


class Gaps:
    """Places of many texts where one word may have changed, with enough on both sides that other texts have too.

    ``tokens`` are the shingles of the texts, each text followed by a zero that ``common`` (whether another
    text has the shingle) leaves out.  A gap breaks the shingles that hold its word, or the place where
    one is missing; ``kept`` others must be common, at least one on each side.
    """

    def __init__(self, tokens: np.ndarray, text: np.ndarray, common: np.ndarray, shingle: int, kept: int):
        self.tokens, self.kept, self.broken = tokens, kept, shingle - 1
        places = np.arange(len(tokens))
        before = places - np.maximum.accumulate(np.where(common, -1, places))
        after = np.minimum.accumulate(np.where(common, len(tokens), places)[::-1])[::-1] - places
        found = []
        for word in (0, 1):
            at = places[: max(len(tokens) - shingle - word, 0)]
            to = at + shingle + word
            at = at[(before[at] > 0) & (after[to] > 0) & (before[at] + after[to] >= kept) & (text[at] == text[to])]
            found.append((at, np.full(len(at), word)))
        self.at, self.word = (np.concatenate(x) for x in zip(*found, strict=True))
        self.least = np.maximum(kept - after[self.at + shingle + self.word], 1)
        self.most = np.minimum(before[self.at], kept - 1)
        self.key = mixed(tokens[self.at] * _ODD + tokens[self.at + shingle + self.word])
        self.between = tokens[self.at + 1] * self.word.astype(np.uint64)

    def choose(self, keys: np.ndarray) -> None:
        chosen = np.isin(self.key, keys)
        for name in ("at", "word", "least", "most", "key", "between"):
            setattr(self, name, getattr(self, name)[chosen])

    def _starts(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for left in range(1, self.kept):
            fits = np.flatnonzero((self.least <= left) & (left <= self.most))
            yield left, fits, 2 * (self.at[fits] + 1 - left) + self.word[fits]

    def _sums(self) -> tuple[RollingHash, np.ndarray]:
        roll = _roll() if len(self.tokens) <= 2 * PART else RollingHash(len(self.tokens))
        sums = np.zeros(len(self.tokens) + 1, np.uint64)
        np.cumsum(self.tokens * roll.powers[: len(self.tokens)], out=sums[1:], dtype=np.uint64)
        return roll, sums

    def passages(self) -> tuple[np.ndarray, np.ndarray]:
        """Each passage around a gap, as twice its start and one more if the gap has a word, and its hash."""
        there = np.zeros(2 * len(self.tokens), bool)
        for _, _, start in self._starts():
            there[start] = True
        start, (roll, sums) = np.flatnonzero(there), self._sums()
        return start, roll.between(sums, start // 2, start // 2 + self.kept + self.broken + start % 2) ^ (start % 2).astype(np.uint64)

    def sides(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each gap in the ``chosen`` passages, the passage and the hash of what stands on both sides."""
        there, (roll, sums) = np.zeros(2 * len(self.tokens), bool), self._sums()
        there[chosen] = True
        out = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
        for left, fits, start in self._starts():
            own = there[start]
            start, a = start[own], self.at[fits[own]] + 1
            b = a + self.broken + start % 2
            both = roll.between(sums, a - left, a) * _ODD + roll.between(sums, b, b + self.kept - left)
            out.append((start, mixed(both + np.uint64(left))))
        return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def changed_passages(docs: DataFrame, chosen: DataFrame, length: int, shingle: int) -> DataFrame:
    """Links (``a``, ``b``) between the ``chosen`` documents that have a passage that is equal but for one word.

    Documents with the same words around the gap are linked to the first of them, so no pairs are
    compared, however many documents share a part of the passage.  Equal passages are looked at
    once, and only where all but the gap occurs in other documents and the gap differs in some.
    """
    texts = stored(docs.join(chosen.select("doc_id").distinct(), "doc_id").select("doc_id", "text"), "passage-texts")
    kept = length - shingle

    def look(step: str):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            roll = _roll()
            for batch in batches:
                tokens = [np.r_[shingles(data, shingle, roll), np.uint64(0)] for data in byte_arrays(batch.column(1))]
                sizes = np.cumsum([len(x) for x in tokens])
                # Many short texts are handled as one.
                cuts = np.flatnonzero(np.diff(sizes // PART, prepend=0, append=-1))
                for low, high in zip([0, *cuts], [*cuts, len(tokens)], strict=True):
                    if low < high:
                        yield pa.RecordBatch.from_pydict(found(step, tokens[low:high], batch.slice(low, high - low)))

        return run

    def found(step: str, parts: list[np.ndarray], batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        tokens, sizes = np.concatenate(parts), np.array([len(x) for x in parts])
        text, first = np.repeat(np.arange(len(parts)), sizes), np.cumsum(sizes) - sizes
        ids = batch.column(0).to_numpy()
        if step == "shingles":
            new = (tokens != 0) & np.r_[True, tokens[1:] != tokens[:-1]]
            return {"key": tokens[new].view(np.int64), "between": ids[text[new]], "doc_id": ids[text[new]]}
        lists = [x.flatten().to_numpy() for x in batch.columns[2:]]
        gaps = Gaps(tokens, text, np.isin(tokens, lists[0].view(np.uint64)) & (tokens != 0), shingle, kept)
        if step == "gaps":
            return {"key": gaps.key.view(np.int64), "between": gaps.between.view(np.int64), "doc_id": ids[text[gaps.at]]}
        gaps.choose(lists[1].view(np.uint64))
        start, key = gaps.passages()
        if step == "passages":
            own = text[start // 2]
            return {"passage": key.view(np.int64), "doc_id": ids[own], "start": start - 2 * first[own]}
        places = lists[2] + 2 * np.repeat(first, np.diff(batch.column(4).offsets.to_numpy()))
        at, sides = gaps.sides(places)
        return {"sides": sides.view(np.int64), "passage": key[np.searchsorted(start, at)].view(np.int64), "doc_id": ids[text[at // 2]]}

    def parted(rows: DataFrame, name: str) -> DataFrame:
        """The keys of each document that others have too, with something else between."""
        own = Window.partitionBy("key")
        for c in ("between", "doc_id"):
            rows = rows.withColumn(f"{c}_parts", F.min(c).over(own) != F.max(c).over(own))
        return stored(rows.where("between_parts AND doc_id_parts").groupBy("doc_id").agg(F.collect_set("key").alias(name)), name)

    keyed = "key long, between long, doc_id long"
    texts = texts.join(parted(texts.mapInArrow(look("shingles"), keyed), "common"), "doc_id")
    texts = texts.join(parted(texts.mapInArrow(look("gaps"), keyed), "gaps"), "doc_id")
    rows = texts.mapInArrow(look("passages"), "passage long, doc_id long, start long")
    holder = F.min(F.struct("doc_id", "start")).over(Window.partitionBy("passage"))
    rows = stored(rows.withColumn("holder", holder), "changed-passages")
    held = rows.where("doc_id = holder.doc_id AND start = holder.start").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    sides = texts.join(held, "doc_id").mapInArrow(look("sides"), "sides long, passage long, doc_id long")
    firsts = sides.select("passage", F.min("doc_id").over(Window.partitionBy("sides")).alias("b")).distinct()
    return rows.join(firsts, "passage").where("doc_id > b").select(F.col("doc_id").alias("a"), "b").distinct()


def _roll() -> RollingHash:
    return RollingHash(2 * PART)


def repeated_passages(docs: DataFrame, passage: int = 50, shingle: int = 5, similarity: float = 0.8,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with the class of documents it shares passages with.

    Returns ``doc_id``, ``n_links`` (documents with which a passage of ``passage``
    words or more was found to be shared, counted at both ends) and ``class_id``:
    the smallest document id that a chain of shared passages leads to, its own
    where it shares none.  Passages are shared where the word shingles of stretches
    of that length have a Jaccard similarity of ``similarity`` or more, or where as many
    neighbouring shingles are equal as that takes.

    Documents are linked to the first that has the passage, not each to each.  Exact
    repeats are always found, and so are passages with one changed, added or missing word
    if ``similarity`` allows that.  Where it allows more changes in a passage, such a one is missed
    if the first document with the same words beside an anchor holds only a part of it,
    at each of the passage's anchors.  Null, empty and shorter texts have no
    passages.  Other columns are ignored; an empty table gives an empty result.

    Rows with the same id count as one document and each get its class.  A document
    without id takes part too; where a class holds only such ones, ``class_id`` is a number above 2**62.
    """
    length = passage - shingle + 1
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    ids = docs.select("id", document_key("id").alias("doc_id"))
    docs = docs.select(document_key("id").alias("doc_id"), "text")

    run, common = least_run(length, shingle, similarity), least_common(length, similarity)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll = _roll()
        for batch in batches:
            found = [(doc, *passage_keys(shingles(data, shingle, roll), length, run, common, roll))
                     for doc, data in zip(batch.column(0).to_pylist(), byte_arrays(batch.column(1)), strict=True)]
            if found:
                yield pa.RecordBatch.from_pydict({
                    "key": np.concatenate([k for _, k, _, _ in found]).view(np.int64),
                    "doc_id": np.concatenate([np.full(len(k), doc, np.int64) for doc, k, _, _ in found]),
                    "place": np.concatenate([p for _, _, p, _ in found]),
                    "equal": np.concatenate([e for _, _, _, e in found]).view(np.int64)})

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll, reach = _roll(), 2 * length
        for batch in batches:
            rows = []
            for other, data, asked in zip(batch.column(0).to_pylist(), byte_arrays(batch.column(1)),
                                          batch.column(2).to_pylist(), strict=True):
                own = shingles(data, shingle, roll)
                for x in asked:
                    theirs = np.frombuffer(x["tokens"], np.uint64)
                    # The shifts that one comparison stands for differ by up to a length.
                    here = own[max(x["there"] - reach, 0) : x["there"] + reach + length]
                    if near_passage(theirs, here, length, similarity):
                        rows.append((x["doc_id"], other))
            columns = zip(*rows, strict=True) if rows else [[], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll, reach = _roll(), 2 * length
        for batch in batches:
            out: dict[str, list] = {"doc_id": [], "first": [], "there": [], "tokens": []}
            for doc, data, asked in zip(batch.column(0).to_pylist(), byte_arrays(batch.column(1)),
                                        batch.column(2).to_pylist(), strict=True):
                own = shingles(data, shingle, roll)
                for x in asked:
                    out["doc_id"].append(doc)
                    out["first"].append(x["first"])
                    out["there"].append(x["there"])
                    out["tokens"].append(own[max(x["here"] - reach, 0) : x["here"] + reach].tobytes())
            yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.binary() if k == "tokens" else pa.int64()) for k, v in out.items()})

    rows = docs.mapInArrow(keys, "key long, doc_id long, place long, equal long")
    firsts = rows.groupBy("key").agg(F.min(F.struct("doc_id", "place")).alias("x"), F.max("doc_id").alias("last")).where(
        "last > x.doc_id").select("key", F.col("x.doc_id").alias("first"), F.col("x.place").alias("there"))
    met = stored(rows.join(firsts, "key").select("doc_id", "place", "equal", "first", "there"), "passage-keys")

    equal = met.where("equal != 0").select("equal", "doc_id")
    holders = equal.groupBy("equal").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("last > b")
    same = stored(equal.join(holders, "equal").where("doc_id > b").select(F.col("doc_id").alias("a"), "b").distinct(), "equal-passages")

    # One comparison for each pair of documents, shift between them and stretch of the text.
    shift, stretch = F.floor((F.col("place") - F.col("there")) / length), F.floor(F.col("place") / length)
    asked = met.where("doc_id > first").groupBy("doc_id", "first", shift.alias("shift"), stretch.alias("stretch")).agg(
        F.min(F.struct(F.col("place").alias("here"), "there")).alias("x"))
    asked = asked.join(same, (asked["doc_id"] == same["a"]) & (asked["first"] == same["b"]), "left_anti")
    asked = asked.groupBy("doc_id").agg(F.collect_list(F.struct("first", "x.here", "x.there")).alias("asked"))
    sides = docs.join(asked, "doc_id").select("doc_id", "text", "asked").mapInArrow(
        around, "doc_id long, first long, there long, tokens binary")
    # A document may stand for very many others, so its comparisons are split over rows.
    sides = sides.groupBy("first", F.pmod("doc_id", F.lit(64)).alias("part"), F.floor(F.col("doc_id") / 65536).alias("range")).agg(
        F.collect_list(F.struct("doc_id", "there", "tokens")).alias("asked"))
    links = docs.join(sides, docs["doc_id"] == sides["first"]).select(docs["doc_id"], "text", "asked").mapInArrow(near, "a long, b long")

    links = stored(links.distinct().unionByName(same), "passage-links")
    if length - shingle >= common:
        # Of the documents that met at a place of the first one, some differ from it and may be like others.
        here, others = ["first", "there"], met.where("doc_id > first")
        apart = others.join(links.select(F.col("a").alias("doc_id"), F.col("b").alias("first")), ["doc_id", "first"], "left_anti")
        several = others.groupBy(here).agg(F.min("doc_id").alias("x"), F.max("doc_id").alias("y")).where("x < y").select(here)
        chosen = met.join(apart.select(here).distinct().join(several, here), here)
        links = stored(links.unionByName(changed_passages(docs, chosen, length, shingle)).distinct(), "all-passage-links")
    ends = links.select(F.explode(F.array("a", "b")).alias("doc_id"))
    counts = ends.groupBy("doc_id").agg(F.count("*").alias("n_links"))
    classes = component_ids(links).select(F.col("node").alias("doc_id"), F.col("component").alias("class_id"))
    return ids.join(counts, "doc_id", "left").join(classes, "doc_id", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("class_id", "doc_id").alias("class_id"))
