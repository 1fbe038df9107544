"""Choosing documents so that each source gets its share of a training mix.

Documents are counted by exact length.  What a source's target needs beyond
whole passes over it is a subset-sum problem on those counts: first the same
share of short and long documents, then bounded-knapsack dynamic programming for
the small rest, which usually meets the target exactly.  Then the documents are picked: of each
length, those that come first in a seeded order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmask.llm.common import stored

# The rest of a budget that dynamic programming fills, in words.
EXACT_WORDS = 20_000
# Parts into which the documents of one source and length are split for ranking.
_RANGES = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def subset_counts(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 17) -> np.ndarray:
    """How many documents of each size to take so that their sizes sum to about ``budget``.

    ``sizes`` ascend.  Takes at most ``counts`` of each, and about the same share
    of any range of sizes.  The sum never exceeds the budget.
    """
    rng = np.random.default_rng(seed)
    taken = np.zeros(len(sizes), np.int64)
    real = sizes > 0
    total = int((sizes * counts).sum())
    if budget <= 0 or total == 0:
        return taken
    if budget >= total:
        return np.where(real, counts, 0)
    # The share is rounded over the running count, so that it also holds where each length has few documents.
    share = max(budget - EXACT_WORDS // 2, 0) / total
    taken[real] = np.diff(np.floor(np.cumsum(counts[real]) * share + rng.random()), prepend=0).astype(np.int64)
    taken = np.minimum(taken, counts)
    left = budget - int((sizes * taken).sum())
    while left < 0:
        # Rounding took a document too many: the shortest that makes up for it goes back, or else the longest.
        held = np.flatnonzero(taken)
        i = held[min(np.searchsorted(sizes[held], -left), len(held) - 1)]
        taken[i] -= 1
        left += int(sizes[i])
    order = rng.permutation(len(sizes))
    for i in order:
        if left <= EXACT_WORDS:
            break
        if real[i]:
            more = min(int(counts[i] - taken[i]), (left - EXACT_WORDS // 2) // int(sizes[i]))
            taken[i] += max(more, 0)
            left -= max(more, 0) * int(sizes[i])
    # Bit s of `reached` says that a sum of s is possible; `by` says which size made it so first.
    reached, by, mask = 1, {}, (1 << (left + 1)) - 1
    for i in order:
        size = int(sizes[i])
        if not 0 < size <= left or reached >> left & 1:
            continue
        free, group = min(int(counts[i] - taken[i]), left // size), 1
        while free > 0 and not reached >> left & 1:
            group = min(group, free)
            new = (reached << size * group) & mask & ~reached
            reached |= new
            while new:
                low = new & -new
                by[low.bit_length() - 1] = (i, group)
                new ^= low
            free, group = free - group, group * 2
    at = reached.bit_length() - 1
    while at:
        i, group = by[at]
        taken[i] += group
        at -= int(sizes[i]) * group
    return taken


def source_targets(sizes: DataFrame, weights: list[float], share: float = 1.5, cap: float = 2.0) -> DataFrame:
    """Words each source should give: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources in
    code-point order, null last, take ``weights`` in turn and divide ``share``
    times all words.  No target exceeds ``cap`` times its source; what is over
    goes to the others by weight.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(weights)))
    rows = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    rows = rows.withColumn("most", F.col("source_size") * F.lit(float(cap)))
    # Sources reach their cap in the order of cap to weight.  Those before the first
    # that isn't full get their cap, and the others the rest by weight.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_ = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - full) / open_
    rows = rows.withColumn("level", level)
    fits = F.col("level") * F.col("weight") <= F.col("most")
    rows = rows.withColumn("level", F.max(F.when(fits, F.col("level"))).over(everything))
    target = F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    return rows.select("source", "source_size", target.alias("target"))


def _fit(seed: int):
    def run(lengths: pd.DataFrame) -> pd.DataFrame:
        lengths = lengths.sort_values("size")
        whole, target = int(lengths["source_size"].iloc[0]), round(lengths["target"].iloc[0])
        passes = target // whole if whole else 0
        sizes, counts = lengths["size"].to_numpy(np.int64), lengths["n"].to_numpy(np.int64)
        extra = subset_counts(sizes, counts, target - passes * whole, seed)
        return lengths[["source", "size", "source_size", "target"]].assign(passes=passes, extra=extra)

    return run


def mix(docs: DataFrame, weights: list[float], share: float = 1.5, cap: float = 2.0, seed: int = 17,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (of the source, see :func:`source_targets`) and ``copies``.  A source smaller
    than its target is taken whole, as often as it fits, before a subset is
    taken once more.  The same rows and seed give the same mix.

    Null texts have no words and are taken only in whole passes; a null source is
    a source of its own.  Every row counts, repeated ones too.  Other columns are
    ignored; an empty table gives an empty result.
    """
    order = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                              word_count(F.col(text_col)).alias("size"), order.alias("order"),
                              F.shiftrightunsigned(order.bitwiseXOR(F.lit(-(2**63))), 54).alias("range")), "sizes")
    parts = rows.groupBy("source", "size", "range").agg(F.count("*").alias("n"))
    lengths = parts.groupBy("source", "size").agg(F.sum("n").alias("n"))
    sources = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sources, weights, share, cap).withColumnRenamed("source", "s")
    fitted = lengths.join(targets, F.col("source").eqNullSafe(F.col("s"))).drop("s").groupBy("source").applyInPandas(
        _fit(seed), "source string, size long, source_size long, target double, passes long, extra long")

    # Each part of a length's seeded order gets what those before it leave.
    earlier = Window.partitionBy("source", "size").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    fitted = fitted.select(F.col("source").alias("s"), F.col("size").alias("z"), "source_size", "target", "passes", "extra")
    parts = parts.join(fitted, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))).select(
        "s", "z", F.col("range").alias("g"), "source_size", "target", "passes", (F.col("extra") - F.col("before")).alias("open"))
    rank = F.row_number().over(Window.partitionBy("source", "size", "range").orderBy("order", "doc_id"))
    rows = rows.withColumn("rank", rank).join(
        parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("range") == F.col("g")))
    copies = F.col("passes") + (F.col("rank") <= F.col("open")).cast("long")
    return rows.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))
