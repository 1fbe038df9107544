"""Writing posts as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_jsonl(df: DataFrame, path: str, overwrite: bool = True) -> str:
    """Write one JSON object per row, replacing what ``path`` held.

    Null fields are written as ``null`` rather than left out, nested structs
    keep their field names, and 64-bit integers are written exactly.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)
    return path


def read_jsonl_lines(spark: SparkSession, path: str) -> DataFrame:
    """The written lines as text, one row per line."""
    return spark.read.text(path).select(F.col("value").alias("line"))
