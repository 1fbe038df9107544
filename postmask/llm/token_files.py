"""Token ids of a corpus in ORC files.

ORC stores the ids with integer run-length encoding, in stripes that separate
tasks can read.  Row indexes and Bloom filters on the document id let a reader
skip what it doesn't need.  Files are written in ascending order of document id.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postmask.llm.common import stored

END_ID = 2
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
# Pieces remembered by a worker, and the longest of them.
_CACHED = 900_000
_LONGEST = 48
_CLOSING = ".,;:!?"
_CACHED_CLOSINGS = 1000


def _byte_letters() -> dict[int, str]:
    """The printable letter by which byte-level vocabularies name each byte."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in shown)
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(others)}


_BYTE_LETTERS = _byte_letters()


class Encoder:
    """Encodes texts piece by piece, remembering the first pieces met.

    The vocabulary joins nothing across the place before a space, and a line
    break between two other characters stands alone, so texts are cut there and
    a piece has the same ids wherever it occurs.  Texts with runs of white space or
    white space of other kinds are cut only at single spaces.  Strings of special
    tokens count as ordinary text.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        # The same merges for single words, without the search for words.
        self.merges = Tokenizer(self.tokenizer.model)
        self.line_break = self._plain(["\n"])[0]
        vocabulary = self.merges.get_vocab()
        self.letters = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.letters[list(vocabulary.values())] = list(map(len, vocabulary))
        self.pieces: dict[str, bytes] = {}
        self.closings: dict[str, bytes] = {"": b""}

    def _plain(self, pieces: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _cut(self, ids: list[int], sizes: list[int]) -> list[bytes]:
        """The ids of strings encoded together, which end where the ids have as many letters."""
        values = np.array(ids, "<u4")
        ends = np.searchsorted(np.cumsum(self.letters[values]), np.cumsum(sizes)) + 1
        ends, data = (4 * ends).tolist(), values.tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _merged(self, words: list[str]) -> list[bytes]:
        """The ids of words (letters after at most one space), which are never cut further."""
        if not words:
            return []
        letters = "\n".join(words).encode().decode("latin-1").translate(_BYTE_LETTERS).split(_BYTE_LETTERS[10])
        found = self.merges.encode_batch_fast([letters], is_pretokenized=True, add_special_tokens=False)[0]
        return self._cut(found.ids, list(map(len, letters)))

    def _joined(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces that each begin with a space or line break and have no other."""
        if not pieces:
            return []
        found = self.tokenizer.encode_batch_fast(["".join(pieces)], add_special_tokens=False)[0]
        return self._cut(found.ids, [len(p.encode()) for p in pieces])

    def _fresh(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of pieces met for the first time, and of their words without closing signs.

        Those with white space inside are left out.
        """
        words = {p for p in pieces if p.isalpha()}
        # Dictionaries of strings, since the garbage collector would go through as many tuples.
        closed: dict[str, str] = {}
        other: dict[str, str] = {}
        for piece in pieces - words:
            word, line = piece.rstrip(_CLOSING), piece[:1] == "\n"
            if word[line:].isalpha():
                closed[piece] = word
                continue
            body = piece[1:] if line else " " + piece
            if len(body.split()) == 1 and not body[-1].isspace() and not body[not line].isspace():
                other[piece] = piece if line else body
        known = self.pieces
        words.update(word for word in closed.values() if word not in known)
        signs = list({piece[len(word) :] for piece, word in closed.items()}.difference(self.closings))
        closings = self.closings | dict(zip(signs, self._plain(signs), strict=True))
        if len(closings) <= _CACHED_CLOSINGS:
            self.closings = closings

        out = dict(zip(words, self._merged([w[1:] if w[0] == "\n" else " " + w for w in words]), strict=True))
        for word in out:
            if word[0] == "\n":
                out[word] = self.line_break + out[word]
        out.update(zip(other, self._joined(list(other.values())), strict=True))
        for piece, word in closed.items():
            if word != piece:
                out[piece] = (out[word] if word in out else known[word]) + closings[piece[len(word) :]]
        return out

    def _safe(self, text: str) -> bytes:
        """The ids of a text with runs of white space or white space of other kinds."""
        return b"".join(self._plain([" " * (i > 0) + p for i, p in enumerate(_SINGLE_SPACE.split(text))]))

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        # A text's first word has no space before it, as after a line break.
        split = [("\n" + t).replace("\n", " \n").split(" ")[1:] for t in texts]
        known = self.pieces
        fresh = self._fresh(set().union(*split).difference(known))
        known.update(fresh)
        out = []
        for text, pieces in zip(texts, split, strict=True):
            try:
                out.append(b"".join(map(known.__getitem__, pieces))[len(self.line_break) :])
            except KeyError:
                out.append(self._safe(text))
        full = len(known) > _CACHED
        for piece in fresh:
            if full or len(piece) > _LONGEST:
                del known[piece]
        return out


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> Encoder:
    """One encoder for each worker process, which serves many tasks."""
    return Encoder(tokenizer_file)


def _encode(tokenizer_file: str, end_id: int, rows: int = 500):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for whole in batches:
            for at in range(0, len(whole), rows):
                batch = whole.slice(at, rows)
                ids = [x + end for x in encoder(batch.column(1).fill_null("").to_pylist())]
                offsets = np.r_[0, np.cumsum([len(x) // 4 for x in ids])].astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, values)], ["doc_id", "ids"])

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write ``doc_id``, ``ids`` to ORC files below ``path``.

    ``end_id`` closes each document; a null or empty text gives it alone.
    ``path`` must not exist.  Rows with equal ids are all written, next to each
    other.  An empty table gives files without rows.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        ordered.mapInArrow(_encode(tokenizer_file, end_id), "doc_id long, ids array<int>")
        .write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
        .option("orc.row.index.stride", "1000").option("compression", "zstd").orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of the files below ``path``; filters on ``doc_id`` skip stripes."""
    return spark.read.schema("doc_id long, ids array<int>").orc(path)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(2)
        offsets, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_pydict({
            "file": batch.column(0), "doc_id": batch.column(1),
            "n_tokens": pa.array(np.diff(offsets).astype(np.int64)), "ids_crc32": pa.array(sums, pa.int64())})


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the stream of ids that the files hold in order.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (with the end id) and ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit integers).  Running sums are taken within each file and over the
    files' totals, so no task sees all documents.
    """
    rows = read_token_files(spark, path).select(F.col("_metadata.file_name").alias("file"), "doc_id", "ids")
    rows = stored(rows.mapInArrow(_sums, "file string, doc_id long, n_tokens long, ids_crc32 long"), "token-index")
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("lowest"))
    before = Window.orderBy("lowest", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("files_before"))
    within = Window.partitionBy("file").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("rows_before", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    return rows.join(files, "file").select(
        "doc_id", (F.col("files_before") + F.col("rows_before")).alias("start"), "n_tokens", "ids_crc32")
