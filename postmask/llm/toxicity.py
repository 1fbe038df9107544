"""Toxicity scores from a chain of linear classifiers.

Categories are predicted one after another.  Each model sees a document's words
and the probabilities of the categories before its own.  For training, those come
from models that did not see the document (out-of-fold), since a model is too sure
of its own training rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmask.llm.common import byte_arrays, mixed

FEATURES = 1 << 18
# Bytes hashed at once, which also ends a word of that length.
PART = 1 << 18
# Bytes of a word that count as a feature: all of it and its stem, for inflected forms.
STEMS = (PART, 4, 6)
# Standard errors by which a word's log-odds must differ from none.
SURE = 2.5
_CODES = np.random.default_rng(99).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    out = np.full(PART + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))
# Letters of a word: A-Z lowered, a-z, digits and all bytes beyond ASCII; zero divides words.
_LETTERS = np.zeros(256, np.uint8)
for _range in ((48, 58), (97, 123), (128, 256)):
    _LETTERS[slice(*_range)] = np.arange(*_range)
_LETTERS[65:91] = np.arange(97, 123)


def word_features(data: np.ndarray) -> np.ndarray:
    """The distinct hashed words and word beginnings of a text, in ascending order."""
    found = []
    for at in range(0, len(data), PART):
        part = _LETTERS[data[at : at + PART]]
        inside = np.r_[False, part != 0, False]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODES[part] * _POWERS[: len(part)], out=sums[1:], dtype=np.uint64)
        for salt, length in enumerate(STEMS):
            to = np.minimum(starts + length, ends)
            found.append(mixed((sums[to] - sums[starts]) * _INVERSES[starts] + np.uint64(salt)) % np.uint64(FEATURES))
    return np.unique(np.concatenate(found)).astype(np.int32) if found else np.empty(0, np.int32)


@dataclass
class Rows:
    """Documents as lists of features, one after another."""

    features: np.ndarray
    starts: np.ndarray
    owner: np.ndarray

    @classmethod
    def of(cls, lists: list[np.ndarray]) -> Rows:
        sizes = np.array([len(x) for x in lists], np.int64)
        return cls(np.concatenate([np.empty(0, np.int32), *lists]), np.r_[0, np.cumsum(sizes)],
                   np.repeat(np.arange(len(lists)), sizes))

    def totals(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, weights[self.features], len(self.starts) - 1)


@dataclass
class Linear:
    """A logistic model on words and on the earlier categories' log-odds."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float

    def probability(self, word_total: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        score = word_total + _log_odds(earlier) @ self.earlier + self.bias
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 0.01, 0.99)
    return np.log(p / (1 - p)) / 4


def fit(rows: Rows, earlier: np.ndarray, labels: np.ndarray, used: np.ndarray, steps: int = 120, penalty: float = 1e-2) -> Linear:
    """Fit on the rows in ``used``.

    Words are scaled by how much oftener they occur in one class than in the other,
    which lets rare but telling words count at once.  Words whose difference may be
    chance are left out, so that they don't add up in long texts.  Labels of one class only give
    a model that always says so.
    """
    y = labels[used].astype(float)
    if len(y) == 0 or y.min() == y.max():
        return Linear(np.zeros(FEATURES), np.zeros(earlier.shape[1]), 30.0 * (2 * y[0] - 1) if len(y) else -30.0)
    inside = used[rows.owner]
    features, owner = rows.features[inside], (np.cumsum(used) - 1)[rows.owner[inside]]
    positive = np.bincount(features, y[owner], FEATURES)
    count = np.bincount(features, minlength=FEATURES)
    scale = np.log((positive + 1) / (y.sum() + 2)) - np.log((count - positive + 1) / (len(y) - y.sum() + 2))
    doubt = np.sqrt(1 / (positive + 1) + 1 / (count - positive + 1))
    scale[np.abs(scale) < SURE * doubt] = 0
    telling = scale[features] != 0
    kept, features = np.unique(features[telling], return_inverse=True)
    owner, values = owner[telling], scale[kept]
    before = _log_odds(earlier[used])
    w = np.zeros(len(kept) + before.shape[1] + 1)
    first, second = np.zeros_like(w), np.zeros_like(w)
    k = len(kept)
    for step in range(1, steps + 1):
        score = np.bincount(owner, (w[:k] * values)[features], len(y)) + before @ w[k:-1] + w[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - y) / len(y)
        slope = np.r_[np.bincount(features, error[owner], k) * values, error @ before, error.sum()] + penalty * w / np.sqrt(len(y))
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        w -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    words = np.zeros(FEATURES)
    words[kept] = w[:k] * values
    return Linear(words, w[k:-1], float(w[-1]))


def fit_chain(rows: Rows, labels: np.ndarray, folds: int = 3) -> list[Linear]:
    """One model for each column of ``labels``, in order."""
    n = len(rows.starts) - 1
    fold = np.arange(n) % folds
    earlier, chain = np.zeros((n, 0)), []
    for category in range(labels.shape[1]):
        y = labels[:, category]
        chain.append(fit(rows, earlier, y, np.ones(n, bool)))
        if category + 1 < labels.shape[1]:
            unseen = np.zeros(n)
            for f in range(folds):
                model = fit(rows, earlier, y, fold != f)
                unseen[fold == f] = model.probability(rows.totals(model.words), earlier)[fold == f]
            earlier = np.c_[earlier, unseen]
    return chain


def predict(chain: list[Linear], rows: Rows) -> np.ndarray:
    """The probability of each category for each row."""
    out = np.zeros((len(rows.starts) - 1, 0))
    for model in chain:
        out = np.c_[out, model.probability(rows.totals(model.words), out)]
    return out


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = pa.array([word_features(x) for x in byte_arrays(batch.column("text"))], pa.list_(pa.int32()))
        yield batch.drop_columns("text").append_column("words", words)


def train(docs: DataFrame, labels: DataFrame, categories: list[str], most_rows: int = 8000,
          id_col: str = "doc_id", text_col: str = "text") -> list[Linear]:
    """Train the chain on labelled documents.

    ``labels`` has the document id and a 0/1 column for each of ``categories``.
    At most ``most_rows`` labelled documents are used, chosen by a hash of the id;
    rows without all labels are left out.  Only these are brought to the driver.
    """
    labels = labels.select(F.col(id_col).cast("long").alias("doc_id"), *[F.col(c).cast("int").alias(f"label_{i}") for i, c in enumerate(categories)])
    sample = labels.dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    # The sample's size is bounded, so it may go to every executor.
    rows = docs.join(F.broadcast(sample), "doc_id")
    schema = ", ".join(["doc_id long", *[f"label_{i} int" for i in range(len(categories))], "words array<int>"])
    table = rows.select("doc_id", *[f"label_{i}" for i in range(len(categories))], "text").mapInArrow(_features, schema).toArrow()
    table = table.sort_by([("doc_id", "ascending")])
    y = np.column_stack([table.column(f"label_{i}").to_numpy() for i in range(len(categories))])
    words = [x.values.to_numpy() for x in table.column("words").combine_chunks()] if len(table) else []
    return fit_chain(Rows.of(words), y.reshape(len(table), len(categories)))


def probability(spark: SparkSession, chain: list[Linear], category: int = -1) -> Callable[[Column], Column]:
    """A function of a text column that gives the probability of one category."""
    shared = spark.sparkContext.broadcast(chain)  # a fixed number of weights

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(predict(shared.value, Rows.of([word_features(x) for x in byte_arrays(texts)]))[:, category])

    return of


def score(docs: DataFrame, chain: list[Linear], categories: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the probability of each category, ``p_<category>``, for every document.

    A null or empty text has no words and gets what the models say of that.
    Repeated rows each give a row; other columns are ignored.
    """
    names = [f"p_{c}" for c in categories]
    shared = docs.sparkSession.sparkContext.broadcast(chain)  # a fixed number of weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = predict(shared.value, Rows.of([word_features(x) for x in byte_arrays(batch.column(1))]))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(x) for x in p.T]], ["doc_id", *names])

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return docs.mapInArrow(run, ", ".join(["doc_id long", *[f"`{n}` double" for n in names]]))
