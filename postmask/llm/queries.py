"""The corpus operators as jobs over a folder of Parquet tables.

Each takes ``(spark, tables_dir)`` and covers every row of the tables it reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmask.llm import (
    decontamination,
    licenses,
    mixing,
    passage_dedup,
    resampling,
    simhash,
    suffix_dedup,
    token_files,
    toxicity,
)
from postmask.llm.common import read_table, tokenizer_folder
from postmask.llm.quality_rules import quality_rules
from postmask.session import work_dir

# Weights that sources take in turn.
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]
# Labels predicted one after another, the last being the one that documents are rejected by.
TOXICITY_CHAIN = ["quality", "toxic"]
TOKENIZER = "byte_bpe_50k.json"


def repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur elsewhere too."""
    return suffix_dedup.repeated_spans(read_table(spark, tables_dir, "documents"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document names or quotes."""
    return licenses.license_scan(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in four bits or fewer."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the token ids of all documents and returns where each lies in the files."""
    path = f"{work_dir(spark, 'token-ids')}.orc"
    tokenizer = os.path.join(tokenizer_folder(), TOKENIZER)
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer)
    return token_files.token_index(spark, path)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that gives sources their weights."""
    rows = mixing.mix(read_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS)
    return rows.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place where a document holds a passage of the benchmark."""
    return decontamination.benchmark_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic, and whether it is to be rejected."""
    docs = read_table(spark, tables_dir, "documents")
    chain = toxicity.train(docs, read_table(spark, tables_dir, "labels"), TOXICITY_CHAIN)
    return toxicity.score(docs, chain, TOXICITY_CHAIN).withColumn("toxic", F.col("p_toxic") > 0.5)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share passages of 50 words or more."""
    return passage_dedup.repeated_passages(read_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to keep, by rules that labels prove safe in each language."""
    return quality_rules(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), F.col("lang")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")


def resembling_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and the tenth drawn by it."""
    rows = resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return rows.select("doc_id", "n_features", "weight", "score", "rank")
