"""Keyed pseudonyms for display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pseudonym_hash(name: Column, secret: str) -> Column:
    """A stable keyed 60-bit pseudonym for ``name``.

    The first 15 hexadecimal digits of SHA-256 over the UTF-8 bytes of
    ``secret + ':' + name``, read as a base-16 integer, so the value lies in
    [0, 2^60).  The name is used exactly as given.  A null name gives null.

    The secret becomes a literal of the query plan, so it shows in plans and
    event logs; keep those as private as the dictionary.
    """
    if secret is None or secret == "":
        raise ValueError("a non-empty secret is required for pseudonyms")
    digest = F.sha2(F.concat(F.lit(secret + ":"), name), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
