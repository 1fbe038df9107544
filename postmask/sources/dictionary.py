"""The pseudonym dictionary store and the legacy single-object file shape.

A store is a folder of versions, ``<store>/v=000001``, ``v=000002``, ...,
each a Parquet table ``(pseudonym bigint, name string, screen_name string)``.
A run reads the latest version and writes the next one; no version is ever
overwritten, so every earlier state of the dictionary stays readable.  A folder
``v=000003-added`` holds only the entries that version 3 adds to version 2, so a run
that finds few new names writes few rows.  Now and then a version is written whole,
which bounds what a reader opens.  Keep the store apart from released posts: it reverses the pseudonyms.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmask.sources.single_object import read_members

DICT_SCHEMA = "pseudonym bigint, name string, screen_name string"
_VERSION = re.compile(r"^v=(\d+)(-added)?$")
# Versions of additions after which one is written whole.
FULL_EVERY = 50


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _version_folders(spark: SparkSession, store: str) -> dict[int, str]:
    """The folder name of each version that was written to its end, ascending."""
    fs, root = _fs(spark, store)
    if not fs.exists(root):
        return {}
    out = {}
    for st in fs.listStatus(root):
        m = _VERSION.match(st.getPath().getName())
        if m and st.isDirectory():
            done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(done):
                out[int(m.group(1))] = m.group()
    return dict(sorted(out.items()))


def list_versions(spark: SparkSession, store: str) -> list[int]:
    """Version numbers present in ``store``, ascending."""
    return list(_version_folders(spark, store))


def version_path(store: str, version: int) -> str:
    return f"{store.rstrip('/')}/v={version:06d}"


def read_version(spark: SparkSession, store: str, version: int | None = None) -> DataFrame | None:
    """One version of the dictionary (the latest by default), or None if empty."""
    folders = _version_folders(spark, store)
    if not folders:
        return None
    version = max(folders) if version is None else version
    if version not in folders:
        raise ValueError(f"{store} has no version {version}")
    names = _since_whole([name for v, name in folders.items() if v <= version])
    return spark.read.schema(DICT_SCHEMA).parquet(*[f"{store.rstrip('/')}/{name}" for name in names])


def _since_whole(names: list[str]) -> list[str]:
    """The last folder that holds a whole version, and those after it."""
    whole = [i for i, name in enumerate(names) if not name.endswith("-added")]
    return names[whole[-1] :]


def write_version(dictionary: DataFrame, store: str, version: int) -> str:
    """Write ``dictionary`` as ``version``; fails if that version exists."""
    path = version_path(store, version)
    dictionary.select("pseudonym", "name", "screen_name").write.mode("errorifexists").parquet(path)
    return path


def write_next_version(spark: SparkSession, dictionary: DataFrame, store: str) -> tuple[int, str]:
    """Write ``dictionary`` as the version after the latest one."""
    versions = list_versions(spark, store)
    nxt = (versions[-1] if versions else 0) + 1
    return nxt, write_version(dictionary, store, nxt)


def add_entries(spark: SparkSession, entries: DataFrame, store: str, full_every: int = FULL_EVERY) -> int:
    """Write the version that adds ``entries`` to the latest one, and return its number.

    Only ``entries`` are written, but for every ``full_every``-th time in a row.
    """
    names = list(_version_folders(spark, store).values())
    entries = entries.select("pseudonym", "name", "screen_name")
    if not names or len(_since_whole(names)) >= full_every:
        stored = read_version(spark, store)
        return write_next_version(spark, entries if stored is None else stored.unionByName(entries), store)[0]
    version = list_versions(spark, store)[-1] + 1
    entries.write.mode("errorifexists").parquet(f"{version_path(store, version)}-added")
    return version


# ---------------------------------------------------------------------------
# Legacy single-object files.


def legacy_written_entries(dictionary: DataFrame) -> DataFrame:
    """``(key, value)`` of the written shape: ``"<pseudonym>": [name, screen_name]``.

    One entry per distinct pseudonym, taking its row with the greatest
    screen_name (nulls least).
    """
    best = dictionary.groupBy("pseudonym").agg(
        F.max_by(
            F.struct("name", "screen_name"),
            F.struct(F.col("screen_name").isNotNull(), F.coalesce("screen_name", F.lit("")), F.col("name")),
        ).alias("row")
    )
    value = F.to_json(F.array(F.col("row.name"), F.col("row.screen_name")))
    return best.select(F.col("pseudonym").cast("string").alias("key"), value.alias("value"))


def legacy_lookup_entries(dictionary: DataFrame) -> DataFrame:
    """``(key, value)`` of the lookup shape: ``"<name>": pseudonym``, the smallest."""
    best = dictionary.groupBy("name").agg(F.min("pseudonym").alias("pseudonym"))
    return best.select(F.col("name").alias("key"), F.col("pseudonym").cast("string").alias("value"))


def write_single_object(entries: DataFrame, path: str, between: str = "\n") -> str:
    """Write ``(key, value-json)`` entries as exactly one file holding one JSON object.

    Members are sorted by key on the executors and streamed by one writer
    task, one member per line (or with other white space ``between``), between an opening and a closing brace; no
    task holds the whole dictionary in memory.  Every member but the first
    starts with a comma, so the file is one valid JSON object.  This is the
    legacy shape that older tools read; large dictionaries belong in the
    versioned Parquet store.
    """
    quoted = F.regexp_replace(F.to_json(F.array(F.col("key"))), r"^\[|\]$", "")
    members = entries.select(F.col("key"), F.concat(quoted, F.lit(":"), F.col("value")).alias("m"))
    # One scalar: the smallest key, whose member carries no leading comma.
    first = members.agg(F.min("key").alias("first")).first()["first"]
    lines = members.select(
        F.lit(1).alias("part"),
        F.col("key"),
        F.when(F.col("key") == F.lit(first), F.col("m")).otherwise(F.concat(F.lit(","), F.col("m"))).alias("value"),
    )
    spark = entries.sparkSession
    braces = spark.createDataFrame([(0, "", "{"), (2, "", "}")], "part int, key string, value string")
    out = braces.unionByName(lines).orderBy("part", "key").select("value")
    out.coalesce(1).write.mode("errorifexists").text(path, lineSep=between)
    return path


def read_single_object(spark: SparkSession, path: str, shape: str) -> DataFrame:
    """Rows of a legacy file; ``shape`` is 'written' or 'lookup'.

    A file is one JSON object, on one line or many; many tasks read it (see
    :func:`postmask.sources.single_object.read_members`).
    """
    members = read_members(spark, path)
    # The parser stops at the end of the first object, before what may follow it.
    one = F.concat(F.lit("{"), F.col("member"), F.lit("}"))
    if shape == "written":
        m = F.from_json(one, "map<string,array<string>>")
        return members.select(F.explode(m).alias("k", "v")).select(
            F.lit("written").alias("shape"),
            F.col("k").alias("key"),
            F.col("k").cast("bigint").alias("pseudonym"),
            F.get(F.col("v"), 0).alias("name"),
            F.get(F.col("v"), 1).alias("screen_name"),
        )
    m = F.from_json(one, "map<string,bigint>")
    return members.select(F.explode(m).alias("k", "v")).select(
        F.lit("lookup").alias("shape"),
        F.col("k").alias("key"),
        F.col("v").alias("pseudonym"),
        F.col("k").alias("name"),
        F.lit(None).cast("string").alias("screen_name"),
    )
