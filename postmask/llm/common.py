"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmask.session import work_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def document_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """The id of a document; one without id is known by its text, above all usual ids."""
    by_text = F.xxhash64(text_col).bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    return F.coalesce(F.col(id_col).cast("long"), by_text)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts lineage with files that every executor can read, so a lost executor
    costs no recomputation of what came before.
    """
    path = f"{work_dir(df.sparkSession, name)}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def byte_arrays(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text of an Arrow string column as its UTF-8 bytes; null gives no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        yield data[a:b]


def tokenizer_folder() -> str:
    """The folder named by TOKENIZER_DIR, where the vocabulary files lie."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the tokenizer file or set TOKENIZER_DIR")
    return folder


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that high and low bits all depend on all input bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
