"""The documents table and what several operators do with its columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(column: str, folds: int) -> Column:
    """A fixed pseudorandom fold number of a row: crc32 of the id as text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def read_texts(batch, column: str = "text") -> list[bytes]:
    """A column of an Arrow batch as UTF-8 bytes, NULL as empty."""
    import pyarrow as pa

    return [x or b"" for x in batch.column(column).cast(pa.large_binary()).to_pylist()]
