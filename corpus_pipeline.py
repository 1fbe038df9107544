"""Prepares a corpus for training: from raw documents to files of token ids.

``run(spark, tables_dir)`` applies ``STAGES`` in order to the ``documents`` table.
Each stage's result is written to the shared checkpoint folder and read again, so
an executor lost later costs only the stage it was working on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postmask.llm import decontamination, mixing, simhash, token_files, toxicity
from postmask.llm.common import document_key, read_table, stored, tokenizer_folder
from postmask.llm.queries import SOURCE_WEIGHTS, TOKENIZER, TOXICITY_CHAIN
from postmask.session import work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifiers don't find toxic."""
    chain = toxicity.train(docs, read_table(spark, tables_dir, "labels"), TOXICITY_CHAIN)
    return docs.where(toxicity.probability(spark, chain)(F.col("text")) <= 0.5)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, in one row.

    Of rows with the same id, the first by text stays.  Documents without id give way to others.
    """
    columns, docs = docs.columns, docs.withColumn("key", document_key())
    turn = F.row_number().over(Window.partitionBy("key").orderBy("text", *columns))
    docs = docs.withColumn("turn", turn).where("turn = 1")
    kept = simhash.near_duplicates(docs, id_col="key").where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    return docs.join(kept, "key", "left_semi").select(*columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    columns, docs = docs.columns, docs.withColumn("key", document_key())
    found = decontamination.benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"), id_col="key")
    return docs.join(found.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select(*columns)


def mixed_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once or twice."""
    columns, docs = docs.columns, docs.withColumn("key", document_key())
    copies = mixing.mix(docs, SOURCE_WEIGHTS, id_col="key").where("copies > 0").select(F.col("doc_id").alias("key"), "copies")
    repeated = docs.join(copies, "key").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select(*columns)


def as_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Writes the token ids and returns where each document lies in the files."""
    path = f"{work_dir(spark, 'token-ids')}.orc"
    token_files.write_token_files(docs, path, os.path.join(tokenizer_folder(), TOKENIZER))
    return token_files.token_index(spark, path)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed_by_source),
    ("token files", as_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
