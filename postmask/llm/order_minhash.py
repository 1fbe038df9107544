"""Document fingerprints that follow the edit distance (order min-hash).

A text is taken as the k-mers of its words, each numbered by how often it came
before.  Each part of the fingerprint picks the few numbered k-mers that come
first in a random order and hashes them in the order in which the text has them.
Two texts agree in a part if they share these k-mers and their order, so moved
passages count as a difference, which plain min-hash does not see.

All parts use one random order of the k-mers, seen as a circle: a part starts at a
point of its own and takes the k-mers that follow.  So each k-mer is hashed and
sorted once, however many parts there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words in a k-mer, k-mers in a part, parts in a fingerprint.
WORDS, PICKED, PARTS = 2, 2, 32
# A long holds 33 bits of a k-mer's hash above the place where it stands.
_PLACE = (1 << 31) - 1
_DIGITS = 8


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _packed(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place.cast("long"))


def _place(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit(_PLACE))


def _kmer(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit(~_PLACE))


def _numbered(ordered: Column) -> Column:
    """For sorted k-mers, how many equal ones stand before each."""
    indexes = F.sequence(F.lit(0), F.size(ordered) - 1)
    new = lambda i: (i == 0) | (_kmer(F.get(ordered, i)) != _kmer(F.get(ordered, i - 1)))

    def runs(starts: Column) -> Column:
        ends = F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.size(ordered)))
        return F.flatten(F.zip_with(starts, ends, lambda a, b: F.sequence(F.lit(0), b - a - 1)))

    return _with(F.filter(indexes, new), runs)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, as 8 hexadecimal digits for each of its parts.

    Null and empty texts and those of white space only share one fingerprint.
    A text shorter than a k-mer is one k-mer.  Equal texts have equal ones.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    filled = _with(hashes, lambda h: F.concat(h, F.array_repeat(F.lit(0).cast("long"), F.greatest(WORDS - F.size(h), F.lit(0)))))
    kmers = _with(filled, lambda h: F.zip_with(
        F.slice(h, 1, F.size(h) - 1), F.slice(h, 2, F.size(h) - 1), lambda a, b: F.xxhash64(a, b)))
    ordered = F.sort_array(_with(kmers, lambda k: F.transform(k, _packed)))

    def numbered(k: Column) -> Column:
        return F.zip_with(k, _numbered(k), lambda x, n: _packed(F.xxhash64(_kmer(x), n), _place(x)))

    # The starting points of the parts, spread evenly over all longs.
    points = [-(2**63) + (i * (2**64 // PARTS) | _PLACE) for i in range(PARTS)]

    def parts(circle: Column) -> Column:
        # Sorted in among the k-mers, a point shows how many come before it.
        marked = F.sort_array(F.concat(circle, F.array(*[F.lit(p) for p in points])))

        def part(marked: Column, point: Column, i: Column) -> Column:
            at = F.array_position(marked, point) - 1 - i
            pick = lambda j: F.get(circle, ((at + j) % F.size(circle)).cast("int"))
            picked = F.array_sort(F.array(*[pick(j) for j in range(PICKED)]), lambda a, b: (_place(a) - _place(b)).cast("int"))
            hashed = F.xxhash64(F.transform(picked, _kmer))
            return F.substring(F.lpad(F.hex(hashed), 16, "0"), 1, _DIGITS)

        return _with(marked, lambda m: F.transform(F.array(*[F.lit(p) for p in points]), lambda p, i: part(m, p, i)))

    circle = F.sort_array(_with(ordered, numbered))
    return F.lower(F.array_join(_with(circle, parts), ""))


def likeness(a: Column, b: Column) -> Column:
    """The share of parts in which two fingerprints agree, from 0 to 1."""
    part = lambda x, i: F.substring(x, i * _DIGITS + 1, F.lit(_DIGITS))
    same = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: part(a, i) == part(b, i))
    return F.size(same) / F.lit(float(PARTS))
