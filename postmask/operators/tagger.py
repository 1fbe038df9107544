"""A trained tagger for places and dates in running text.

It reads how words are written (capitals, digits, beginnings and endings) and what stands
beside them, so it also finds names that no list has.  It learns from posts in which
the redaction rules marked what they know, and scores all words of a batch at once.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmask.operators.detect import with_findings

TYPES = ("LOCATION", "DATE_TIME")
FEATURES = 1 << 16
_TOKEN = re.compile(r"\w+|[^\w\s]")
_RUNS = re.compile(r"(.)\1+")

Span = tuple[str, int, int, float]


def shape(word: str) -> str:
    """Capitals, letters, digits and signs of a word, runs shortened: ``Rome`` is ``Xx``."""
    kinds = "".join("X" if c.isupper() else "x" if c.isalpha() else "9" if c.isdigit() else c for c in word)
    return _RUNS.sub(r"\1", kinds) if len(kinds) > 2 else kinds


def features(words: Sequence[str]) -> list[list[int]]:
    """The hashed features of each word of a text."""
    shapes = ["^", "^", *map(shape, words), "$", "$"]
    lower = ["^", *[w.lower() for w in words], "$"]
    out = []
    for i, word in enumerate(lower[1:-1]):
        a, b, c, d, e = shapes[i : i + 5]
        found = ("bias", c, b + " " + c, c + " " + d, f"{b} {c} {d}", f"{a} {b} {c}", f"{c} {d} {e}",
                 c + word[:3], c + word[-3:], c + "<" + lower[i], c + ">" + lower[i + 2], f"{c} {min(len(word), 12)}")
        out.append([zlib.crc32(f"{k}{x}".encode()) % FEATURES for k, x in enumerate(found)])
    return out


@dataclass
class Tagger:
    """Weights of each feature for no type and for each of ``TYPES``."""

    weights: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        score = self.weights[rows].sum(1)
        score = np.exp(score - score.max(1, keepdims=True))
        return score / score.sum(1, keepdims=True)

    def many(self, texts: Sequence[str]) -> list[list[Span]]:
        """The spans of each text; neighbouring words of one type are one span."""
        tokens = [list(_TOKEN.finditer(t)) for t in texts]
        rows = [f for found in tokens for f in features([m.group() for m in found])]
        if not rows:
            return [[] for _ in texts]
        p = self.probabilities(np.array(rows))
        kinds, scores, at, out = p.argmax(1).tolist(), p.max(1).tolist(), 0, []
        for found in tokens:
            spans, before = [], 0
            own = slice(at, at + len(found))
            for m, kind, score in zip(found, kinds[own], scores[own], strict=True):
                if kind and kind == before:
                    name, start, _, least = spans.pop()
                    spans.append((name, start, m.end(), min(least, score)))
                elif kind:
                    spans.append((TYPES[kind - 1], m.start(), m.end(), score))
                before = kind
            at += len(found)
            out.append(spans)
        return out

    def __call__(self, text: str) -> list[Span]:
        return self.many([text])[0]


def fit(texts: Sequence[str], marked: Sequence[Sequence[tuple[str, int, int]]], steps: int = 50, rate: float = 0.3) -> Tagger:
    """Train on texts and the spans marked in them."""
    rows, labels = [], []
    for text, spans in zip(texts, marked, strict=True):
        found = list(_TOKEN.finditer(text))
        rows += features([m.group() for m in found])
        labels += [next((TYPES.index(k) + 1 for k, a, b in spans if a <= m.start() and m.end() <= b), 0) for m in found]
    tagger = Tagger(np.zeros((FEATURES, len(TYPES) + 1)))
    if not rows:
        return tagger
    x, y = np.array(rows), np.eye(len(TYPES) + 1)[labels]
    squares = np.full_like(tagger.weights, 1e-8)
    for _ in range(steps):
        error = (tagger.probabilities(x) - y) / len(y) ** 0.5
        flat = x.ravel()
        slope = np.stack([np.bincount(flat, np.repeat(e, x.shape[1]), FEATURES) for e in error.T], 1)
        squares += slope**2
        tagger.weights -= rate * slope / np.sqrt(squares)
    return tagger


def train_tagger(posts: DataFrame, places, most_posts: int = 5000, text: str = "text") -> Tagger:
    """Train on what the rules find in at most ``most_posts`` different texts.

    The texts are chosen by a hash, so the same posts give the same tagger.  Only
    they come to the driver.  A place in small letters may be a common word that a list
    happens to hold, so only those with a capital count as places.
    """
    texts = posts.select(F.col(text).alias("text")).where("text != ''").distinct()
    sample = with_findings(texts.orderBy(F.xxhash64("text"), "text").limit(most_posts), places)
    named = lambda f: (f["entity_type"] == "LOCATION") & (f["value"] != F.lower(f["value"]))
    known = F.filter("found", lambda f: named(f) | (f["entity_type"] == "DATE_TIME"))
    rows = sample.select("text", F.transform(known, lambda f: F.struct(f["entity_type"], f["start"], f["end"])).alias("spans")).collect()
    return fit([r.text for r in rows], [[tuple(s) for s in r.spans] for r in rows])


def tagger_factory(tagger: Tagger) -> Callable[[], Tagger]:
    """A model factory for :func:`postmask.operators.detect.detect_with_model`."""
    return lambda: tagger
