"""Reading files that are one JSON object each, with many tasks.

Spark cuts such a file at its commas, in parts that separate tasks read.  Whether a comma
divides two members depends on what is open before it: a string, a list or an inner
object.  So one pass finds how each part changes that, which gives the state that
each part begins in, and a second one puts the members together.  No task or row
holds more than a part's members, one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_ESCAPE = re.compile(r"\\.", re.DOTALL)


def after(piece: str, inside: bool, depth: int) -> tuple[bool, int]:
    """Whether a string is open after ``piece``, and how many lists and objects are."""
    segments = _ESCAPE.sub("", piece).split('"')
    for text in segments[int(inside) :: 2]:
        depth += text.count("{") + text.count("[") - text.count("}") - text.count("]")
    return inside ^ (len(segments) % 2 == 0), depth


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple[str, int], Iterator[str]]]:
    """The pieces of each part in a task, in order."""
    rows = (row for batch in batches for row in zip(batch["file"], batch["part"], batch["value"], strict=True))
    for key, pieces in groupby(rows, key=lambda r: r[:2]):
        yield key, (r[2] for r in pieces)


def _changes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each part does to the state, begun outside a string or inside one."""
    for (file, part), pieces in _parts(batches):
        states = [(False, 0), (True, 0)]
        for piece in pieces:
            states = [after(piece, *s) for s in states]
        yield pd.DataFrame([(file, part, *states[0], *states[1])], columns=["file", "part", "string0", "depth0", "string1", "depth1"])


def _fragments(begins: dict[tuple[str, int], tuple[bool, int]], rows: int = 10_000):
    """Members, and the pieces of members that other parts continue."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["file", "part", "n", "starts", "last", "text"]
        for (file, part), pieces in _parts(batches):
            out, open_, n = [], [], 0
            state = begins[file, part]
            starts = part == 0 or state == (False, 1)
            for piece in pieces:
                if open_ and state == (False, 1):
                    out.append((file, part, n, starts, False, ",".join(open_)))
                    open_, n, starts = [], n + 1, True
                    if len(out) == rows:
                        yield pd.DataFrame(out, columns=names)
                        out = []
                open_.append(piece)
                state = after(piece, *state)
            yield pd.DataFrame([*out, (file, part, n, starts, True, ",".join(open_))], columns=names)

    return run


def read_members(spark: SparkSession, path: str) -> DataFrame:
    """The members of each JSON object below ``path``, as ``file`` and ``member`` (JSON text, ``"key":value``).

    The object may stand on one line or on many.  The last member keeps the object's closing brace.
    """
    pieces = spark.read.text(path, lineSep=",").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), "value")
    # One row for each part of a file, of which there are as many as read tasks.
    changes = pieces.mapInPandas(_changes, "file string, part long, string0 boolean, depth0 int, string1 boolean, depth1 int")
    begins = {}
    for file, parts in groupby(sorted(map(tuple, changes.collect())), key=lambda r: r[0]):
        inside, depth = False, 0
        for _, part, *change in parts:
            begins[file, part] = inside, depth
            inside, depth = change[2 * inside], depth + change[2 * inside + 1]
    found = pieces.mapInPandas(_fragments(begins), "file string, part long, n long, starts boolean, last boolean, text string")
    whole = found.where("starts and not last").select("file", F.col("text").alias("member"))
    # At most two for each part: its first, if begun before, and its last.
    edges = found.where("last or not starts")
    order = Window.partitionBy("file").orderBy("part", "n")
    edges = edges.withColumn("group", F.sum(F.col("starts").cast("int")).over(order))
    texts = F.transform(F.array_sort(F.collect_list(F.struct("part", "n", "text"))), lambda x: x["text"])
    joined = edges.groupBy("file", "group").agg(F.array_join(texts, ",").alias("member")).select("file", "member")
    members = whole.unionByName(joined)
    return members.withColumn("member", F.regexp_replace("member", r"^\s*\{", ""))
