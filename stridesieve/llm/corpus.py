"""Readers for the document tables, and column expressions shared by all text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, when, xxhash64

from stridesieve.operators.skew import estimated_bytes

WHITESPACE = r"\x20\x09-\x0D"
ROW_GROUP_BYTES = 128 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.

    A single small file is repartitioned because it may contain only one row group, which would
    limit processing to one core.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    if (
        estimated_bytes(documents) <= ROW_GROUP_BYTES
        and len(documents.inputFiles()) == 1
    ):
        return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return documents


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table: ``doc_id`` and the 0/1 labels ``quality`` and ``toxic``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def doc_key() -> Column:
    """Build a composite key that identifies a document even if its ID is null or duplicated.

    Keys sort by ID, with null IDs last.
    """
    return struct(
        doc_id().isNull().alias("unnamed"),
        coalesce(doc_id(), lit(0)).alias("id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("doc_key")


def doc_id_from_key(key_col: str) -> Column:
    """Extract ``doc_id`` from a column of :func:`doc_key` values."""
    return when(~col(f"{key_col}.unnamed"), col(f"{key_col}.id"))


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether ``crc32(str(doc_id)) % n_folds == fold``. Null IDs belong to no fold."""
    checksum = crc32(doc_id().cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
