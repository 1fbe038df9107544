"""Quality rules with thresholds that labelled documents prove safe.

Each document is measured once.  For every stratum (a language, say) and rule, a
cutoff may be used only if an exact binomial test on labelled documents shows that
it rejects few good ones.  All tests together are wrong with a small, chosen chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma, log, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmask.llm.common import byte_arrays, stored

# Words of a window that counts as repeated when it occurs twice.
WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words", "n_capitals", "n_signs")
# Steps into which a rule's value from 0 to 1 is divided.
STEPS = 1000
# Parts into which documents of one stratum are split to meet its thresholds.
_SPREAD = 64

_SPACE, _SYMBOL, _CAPITAL, _SIGN, _START = 1, 2, 4, 8, 16
_KINDS = np.full(256, _START, np.uint8)
_KINDS[0x80:0xC0] = 0  # bytes inside a character
_KINDS[list(b"\t\n\v\f\r ")] = _SPACE
_KINDS[list(b"#*$%&|<>")] |= _SYMBOL
_KINDS[ord("A") : ord("Z") + 1] |= _CAPITAL
_KINDS[[c for c in range(33, 127) if not chr(c).isalnum()]] |= _SIGN


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in windows of eight that occur twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    runs = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    if len(numbers) == len(words):
        return 0
    # Number all runs of 2, 4 and 8 words from those of half the length.
    for half in (1, 2, 4):
        pairs = runs[:-half] * (int(runs.max()) + 1) + runs[half:]
        runs = np.unique(pairs, return_inverse=True)[1]
    often = np.bincount(runs)[runs] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += often
    edges[WINDOW : WINDOW + n] -= often
    return int((np.cumsum(edges) > 0).sum())


def measured(text: np.ndarray) -> tuple[int, ...]:
    """The values of ``MEASURES`` for a text's UTF-8 bytes."""
    data = text.tobytes()
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    count = np.bincount(_KINDS[text], minlength=32)
    of = lambda kind: int(count[[k for k in range(32) if k & kind]].sum())
    return (len(words), of(_START), of(_SYMBOL), len(lines) - len(set(lines)), len(lines), repeated_words(words), of(_CAPITAL), of(_SIGN))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.array([measured(x) for x in byte_arrays(batch.column("text"))], np.int64).reshape(len(batch), len(MEASURES))
        others = batch.drop_columns("text")
        yield pa.RecordBatch.from_arrays([*others.columns, *[pa.array(x) for x in values.T]], [*others.schema.names, *MEASURES])


def measure(docs: DataFrame, stratum: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``stratum`` and the ``MEASURES`` of every document.

    ``n_words`` (divided by ASCII white space), ``word_chars`` (their characters),
    ``n_symbols`` (``#*$%&|<>``), ``n_lines`` with words, ``n_dup_lines`` (those
    equal to an earlier one), ``n_repeat_words`` (see :func:`repeated_words`),
    ``n_capitals`` (A-Z) and ``n_signs`` (other ASCII characters that are neither
    letters nor digits).
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), stratum.cast("string").alias("stratum"), F.col(text_col).cast("string").alias("text"))
    return docs.mapInArrow(_measure, ", ".join(["doc_id long", "stratum string", *[f"{m} long" for m in MEASURES]]))


def usual_rules() -> dict[str, Column]:
    """What the rules look at, as values from 0 to 1 that are higher in worse documents."""
    share = lambda part, whole: F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))
    return {
        "symbols": share("n_symbols", "word_chars"),
        "signs": share("n_signs", "word_chars"),
        "capitals": share("n_capitals", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "long_words": share("word_chars", "n_words") / 50,
    }


def binomial_tail(hits: np.ndarray, trials: np.ndarray, chance: float) -> np.ndarray:
    """The probability of at most ``hits`` successes, or 1 where they reach the expected number.

    Terms are added from ``hits`` downwards; those more than ten standard
    deviations below are too small to count.
    """
    out = np.ones(len(hits))
    for i, (k, n) in enumerate(zip(hits.tolist(), trials.tolist(), strict=True)):
        if k < n * chance:
            first = lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(chance) + (n - k) * log1p(-chance)
            j = np.arange(k, max(k - int(10 * (n * chance) ** 0.5) - 50, 0), -1)
            ratios = j * (1 - chance) / ((n - j + 1) * chance)
            out[i] = min(np.exp(first) * (1 + np.cumprod(ratios).sum()), 1.0)
    return out


def safe_cutoffs(docs: DataFrame, labels: DataFrame, rules: dict[str, Column], limit: float = 0.05, risk: float = 0.05,
                 price: float = 5.0, good_col: str = "quality") -> DataFrame:
    """The cutoff of each rule in each stratum: ``stratum``, ``rule``, ``cutoff``.

    Half of the labelled documents is held out.  A cutoff is safe if so few good
    documents of that half reach it that a true share of ``limit / len(rules)`` or
    more would be a surprise.  The cutoffs of a rule are tested from the highest
    down to the first that fails, so that they share one error chance; ``risk`` is
    divided among all rules and strata.  So the rules together reject more than
    ``limit`` of a stratum's good documents nowhere, but for the chance ``risk``.
    Of the safe cutoffs, the other half picks the one that rejects most bad
    documents, a good one costing as much as ``price`` bad ones.  Rules
    without a useful safe cutoff are left out.
    """
    good = labels.where(F.col("doc_id").isNotNull() & F.col(good_col).isNotNull())
    good = good.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min(F.col(good_col).cast("int")).alias("good"))
    step = lambda value: F.least(F.floor(value * STEPS), F.lit(STEPS)).cast("int")
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), step(v).alias("cutoff")) for name, v in rules.items()]))
    held = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(2)) == 0
    rows = docs.join(good, "doc_id").select("stratum", "good", held.alias("held"), values.alias("v"))
    number = lambda condition: F.count(F.when(condition, 1))
    is_good = F.col("good") == 1
    counts = stored(rows.groupBy("stratum", "v.rule", "v.cutoff").agg(
        number(is_good & F.col("held")).alias("held_good"), number(is_good & ~F.col("held")).alias("good"),
        number(~is_good & ~F.col("held")).alias("bad")), "rule-counts")
    share = limit / len(rules)
    tests = len(rules) * max(counts.select("stratum").distinct().count(), 1)

    @F.pandas_udf("double")
    def tail(hits: pd.Series, trials: pd.Series) -> pd.Series:
        return pd.Series(binomial_tail(hits.to_numpy(), trials.to_numpy(), share))

    one = Window.partitionBy("stratum", "rule")
    down = one.orderBy(F.desc("cutoff"))
    gain = F.sum("bad").over(down) - F.sum("good").over(down) * price
    rows = counts.select("stratum", "rule", "cutoff", gain.alias("gain"),
                         F.sum("held_good").over(down).alias("hits"), F.sum("held_good").over(one).alias("trials"))
    safe = rows.where((tail("hits", "trials") <= risk / tests) & (F.col("gain") > 0))
    return safe.groupBy("stratum", "rule").agg(F.max_by("cutoff", F.struct("gain", "cutoff")).alias("cutoff"))


def verdicts(docs: DataFrame, cutoffs: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """``docs`` with ``failed_rules``: the rules whose cutoff in its stratum a document reaches.

    A stratum may hold most documents, so its cutoffs are repeated for parts of it.
    """
    limits = cutoffs.groupBy(F.col("stratum").alias("s")).agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits"))
    limits = limits.withColumn("p", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(_SPREAD)).cast("int")
    docs = docs.withColumn("part", part)
    docs = docs.join(limits, F.col("stratum").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")), "left")
    failed = [F.when(F.floor(v * STEPS) >= F.col("limits")[name], F.lit(name)) for name, v in rules.items()]
    return docs.withColumn("failed_rules", F.array_compact(F.array(*failed))).drop("s", "p", "part", "limits")


def quality_rules(docs: DataFrame, labels: DataFrame, stratum: Column, least_words: int = 20, most_repeated_percent: int = 30,
                  limit: float = 0.05, risk: float = 0.05, rules: dict[str, Column] | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure every document and decide which to keep.

    Returns ``doc_id``, ``stratum``, the ``MEASURES``, ``base_failed`` (fewer than
    ``least_words`` words, or more than ``most_repeated_percent`` of them in repeated
    windows), ``failed_rules`` and ``kept`` (no base rule and none of ``rules`` failed).
    ``labels`` gives ``doc_id`` and ``quality`` (1 good, 0 bad) for some documents; see
    :func:`safe_cutoffs` for ``limit`` and ``risk``.  Documents that fail a base rule
    don't count there.

    A null or empty text has no words and fails.  A null stratum is one of its own.
    Repeated rows each give a row.  A document with differing labels counts as bad.
    Without enough labels no rule is proven safe, and only the base rules reject.
    """
    rules = usual_rules() if rules is None else rules
    rows = stored(measure(docs, stratum, id_col, text_col), "measures")
    repeated = F.col("n_repeat_words") * 100 > F.col("n_words") * most_repeated_percent
    rows = rows.withColumn("base_failed", (F.col("n_words") < least_words) | repeated)
    cutoffs = stored(safe_cutoffs(rows.where("not base_failed"), labels, rules, limit, risk), "cutoffs")
    rows = verdicts(rows, cutoffs, rules)
    return rows.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
