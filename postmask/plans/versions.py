"""Audit of a dictionary store: what each version added and lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postmask.plans.jobs import table
from postmask.session import work_dir

ENTRY = ("pseudonym", "name", "screen_name")


def version_entries(stored: DataFrame) -> DataFrame:
    """The distinct entries of each version, with how often it holds them (``copies``),
    whether the version before lacks them (``added``), and the version that lost them
    (``lost_in``, null if the next one has them or there is none)."""
    entries = stored.groupBy("version", *ENTRY).agg(F.count("*").alias("copies"))
    # One row per version, so this window is small however large the store is.
    order = Window.orderBy("version")
    versions = stored.select("version").distinct().select(
        "version", F.lag("version").over(order).alias("before"), F.lead("version").over(order).alias("after"))
    own = Window.partitionBy(*ENTRY).orderBy("version")
    entries = entries.join(versions, "version")
    return entries.select(
        "version", *ENTRY, "copies",
        (~F.lag("version").over(own).eqNullSafe(F.col("before")) | F.col("before").isNull()).alias("added"),
        F.when(~F.lead("version").over(own).eqNullSafe(F.col("after")), F.col("after")).alias("lost_in"))


def version_report(entries: DataFrame) -> DataFrame:
    """Rows, entries, and added and lost entries of each version."""
    held = entries.groupBy("version").agg(
        F.sum("copies").alias("rows"), F.count("*").alias("entries"), F.count_if("added").alias("added"))
    lost = entries.where("lost_in is not null").groupBy(F.col("lost_in").alias("version")).agg(F.count("*").alias("lost"))
    return held.join(lost, "version", "left").select(
        "version", "rows", "entries", "added", F.coalesce("lost", F.lit(0)).cast("bigint").alias("lost"))


def dictionary_versions_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the stored versions; the entries that each added are written to the run's folder."""
    path = work_dir(spark, "dictionary-versions")
    version_entries(table(spark, tables_dir, "dictionary_versions")).write.parquet(f"{path}/entries")
    entries = spark.read.parquet(f"{path}/entries")
    entries.where("added").select("version", *ENTRY).write.parquet(f"{path}/added")
    return version_report(entries)
