"""Drawing documents so that the sample resembles a target collection.

Words are cut, numbered and counted by Arrow's own functions on whole batches;
only distinct word runs are ever spelled out.  Each run falls into a bucket, and a
document weighs as much as its buckets are commoner in the target than in the corpus.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmask.llm.common import stored

# What divides words: ASCII characters other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Rows whose words are in memory at once.
ROWS = 256


def word_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all runs of 1 to ``longest`` words.

    Returns them, the row that each is from, and the number of words of each row.
    """
    # Lowered before the cast: after it, Arrow would read a slice from the start of the whole column.
    lists = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")).cast(pa.large_string()), BETWEEN_WORDS)
    owner = pc.list_parent_indices(lists).to_numpy()
    words = pc.list_flatten(lists).dictionary_encode()
    index, names = words.indices.to_numpy(), words.dictionary
    real = index != pc.index(names, pa.scalar("", names.type)).as_py()
    owner, index = owner[real], index[real]
    n_words = np.bincount(owner, minlength=len(texts))
    found, owners, run, spelled = [], [], index, names
    for length in range(1, longest + 1):
        if length > 1:
            # Runs of the last length and the word after them, where that is in the same row.
            inside = owner[length - 1 :] == owner[: len(owner) - length + 1]
            pairs = run[: len(inside)].astype(np.int64) * len(names) + index[length - 1 :]
            kept, run = np.unique(pairs, return_inverse=True)
            spelled = pc.binary_join_element_wise(spelled.take(pa.array(kept // len(names))), names.take(pa.array(kept % len(names))), pa.scalar(" ", names.type))
        else:
            inside = np.ones(len(owner), bool)
        sums = np.fromiter(map(zlib.crc32, spelled.cast(pa.large_binary()).to_pylist()), np.int64, len(spelled)) % buckets
        found.append(sums[run[inside]])
        owners.append(owner[: len(inside)][inside])
    return np.concatenate(found), np.concatenate(owners), n_words


def _totals(longest: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                total += np.bincount(word_buckets(batch.column(0).slice(at, ROWS), longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return run


def bucket_counts(texts: DataFrame, longest: int, buckets: int, text_col: str = "text") -> np.ndarray:
    """How many word runs of all texts fall into each bucket: one number for each comes to the driver."""
    text = texts.select(F.col(text_col).cast("string"))
    rows = text.mapInArrow(_totals(longest, buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a word run of each bucket adds to a document's weight, in thousandths, rounded down."""
    n, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n)))) for a, b in pairs], np.int64)


def _weights(gain: np.ndarray, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                rows = batch.slice(at, ROWS)
                found, owner, n_words = word_buckets(rows.column(1), longest, len(gain))
                order = np.argsort(owner, kind="stable")
                sums = np.r_[0, np.cumsum(gain[found[order]])]
                n = np.bincount(owner, minlength=len(rows))
                ends = np.cumsum(n)
                columns = [pa.array(x, pa.int64()) for x in (n_words, n, sums[ends] - sums[ends - n])]
                yield pa.RecordBatch.from_arrays([rows.column(0), *columns], ["doc_id", "n_words", "n_features", "weight"])

    return run


def gumbel(key: Column, seed: int) -> Column:
    """Random noise in thousandths, the same for the same key and seed.

    Taking the highest of weight plus such noise draws without replacement, with
    chances in proportion to exp(weight).
    """
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / F.lit(2.0**32))))


def ranked(rows: DataFrame, most: int) -> DataFrame:
    """``rows`` with ``rank``: the place by falling ``score``, then ``doc_id``, up to ``most``; else null.

    Scores are cut into ranges, which are ranked on their own after those above.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(rows.approxQuantile("score", [i / n for i in range(1, n)], 0.2 / n)), reverse=True)
    cuts = F.array(*[F.lit(int(c)) for c in cuts]).cast("array<long>")
    rows = rows.withColumn("range", F.size(F.filter(cuts, lambda c: c >= F.col("score"))))
    before, starts = 0, {}
    for part, count in rows.groupBy("range").count().orderBy("range").collect():
        starts[part], before = before, before + count
    drawn = [part for part, start in starts.items() if start < most]
    start = F.create_map(*[F.lit(x) for part in drawn for x in (part, starts[part])]) if drawn else F.lit(None)
    place = F.row_number().over(Window.partitionBy("range").orderBy(F.desc("score"), "doc_id"))
    inside = F.col("range").isin(drawn)
    top = rows.where(inside).withColumn("rank", (place + (start[F.col("range")] if drawn else F.lit(0))).cast("long"))
    top = top.withColumn("rank", F.when(F.col("rank") <= most, F.col("rank")))
    return top.unionByName(rows.where(~inside).withColumn("rank", F.lit(None).cast("long"))).drop("range")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
             least_words: int = 20, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents by their likeness to the texts of ``target``.

    Returns for every document ``doc_id``, ``n_words``, ``n_features`` (runs of 1 to
    ``longest`` words), ``weight``, ``score`` (with the noise of :func:`gumbel`) and
    ``rank`` among those drawn, else null.  Only documents of ``least_words`` words
    or more are drawn, and ``percent`` is of their number.

    A null or empty text has no words and weight zero.  A null id has no noise,
    hence no score, and is never drawn.  Repeated rows each count and each may be drawn.  Other
    columns are ignored.  An empty target favours what is rare in the corpus.
    """
    gain = gains(bucket_counts(docs, longest, buckets, text_col), bucket_counts(target, longest, buckets, target_text_col))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.mapInArrow(_weights(gain, longest), "doc_id long, n_words long, n_features long, weight long")
    rows = stored(rows.withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed)), "weights")
    fits = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    open_ = rows.where(fits)
    drawn = ranked(open_, open_.count() * percent // 100)
    return drawn.unionByName(rows.where(~fits).withColumn("rank", F.lit(None).cast("long")))
