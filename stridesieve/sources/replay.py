"""Replay archived tables as the files and batches in which they originally arrived.

Used to backfill new jobs. Rows are only regrouped, never modified.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, lpad, pmod, width_bucket, xxhash64

from stridesieve.functions.times import instant, utc_period
from stridesieve.operators.projection import union_all
from stridesieve.schemas import FEEDS
from stridesieve.sources import folders
from stridesieve.sources.scratch import scratch_path
from stridesieve.sources.tables import list_partition_values, read_partitions

NUM_BATCHES = 3


def restore_feeds(lines: DataFrame) -> str:
    """Write archived landing lines as JSON Lines partitioned by feed and return the root path."""
    spark = lines.sparkSession
    root = scratch_path(spark, "landing")
    lines.select("feed", "line_text").write.partitionBy("feed").text(root)
    for feed in FEEDS:
        folders.make_folder(spark, f"{root}/feed={feed.name}")
    return root


def restore_files(lines: DataFrame) -> str:
    """Write archived landing lines partitioned by ``file_name`` and return the root path."""
    root = scratch_path(lines.sparkSession, "landing")
    lines.select("file_name", "line_text").write.partitionBy("file_name").text(root)
    return root


def iter_quarterly_batches(*tables: DataFrame) -> Iterator[tuple[str, list[DataFrame]]]:
    """Yield a batch name and one DataFrame per table for each UTC arrival quarter, oldest first.

    The tables are scanned once; each batch then reads only its own partition.
    """
    spark = tables[0].sparkSession
    quarter = utc_period(instant("received_epoch"), "quarter").cast("string")
    roots = [
        _split_into_batches(table, coalesce(quarter, lit("undated")))
        for table in tables
    ]
    for batch_name in _list_batch_names(spark, roots):
        yield batch_name, [
            read_partitions(
                spark, root, table.schema.simpleString(), "delivery", [batch_name]
            )
            for table, root in zip(tables, roots)
        ]


def arrive_in_order(
    tables: Mapping[str, DataFrame], inbox: str, num_batches: int = NUM_BATCHES
) -> Iterator[str]:
    """Replay tables into ``<inbox>/<name>`` in ``received_epoch`` order; yield after each batch.

    Batches cover equal time ranges, with the same boundaries for all tables.
    """
    epochs = union_all(*(table.select("received_epoch") for table in tables.values()))
    start, end = epochs.agg(F.min("received_epoch"), F.max("received_epoch")).first()
    batch_id = width_bucket(
        "received_epoch", lit(start or 0), lit((end or 0) + 1.0), num_batches
    )
    roots = {
        name: _split_into_batches(table, _format_batch_name(batch_id))
        for name, table in tables.items()
    }
    return _deliver_batches(epochs.sparkSession, roots, inbox)


def land_files(
    lines: DataFrame, inbox: str, num_batches: int = NUM_BATCHES
) -> Iterator[str]:
    """Replay archived files into ``<inbox>/<feed>`` in arbitrary order; yield after each batch.

    Each file becomes a ``file_name=<name>`` directory of part files, so that no single task has to
    write a large file.
    """
    spark = lines.sparkSession
    root = scratch_path(spark, "deliveries")
    batch_name = _format_batch_name(pmod(xxhash64("file_name"), num_batches)).alias(
        "delivery"
    )
    batched_lines = lines.select("feed", batch_name, "file_name", "line_text")
    batched_lines.write.partitionBy("feed", "delivery", "file_name").text(root)
    return _deliver_batches(
        spark, {feed.name: f"{root}/feed={feed.name}" for feed in FEEDS}, inbox
    )


def _format_batch_name(batch_id: Column) -> Column:
    return lpad(batch_id.cast("string"), 6, "0")


def _split_into_batches(table: DataFrame, batch_name: Column) -> str:
    root = scratch_path(table.sparkSession, "deliveries")
    table.withColumn("delivery", batch_name).write.partitionBy("delivery").parquet(root)
    return root


def _list_batch_names(spark: SparkSession, roots: list[str]) -> list[str]:
    return sorted(
        {
            name
            for root in roots
            for name in list_partition_values(spark, root, "delivery")
        }
    )


def _deliver_batches(
    spark: SparkSession, roots: Mapping[str, str], inbox: str
) -> Iterator[str]:
    for table in roots:
        folders.make_folder(spark, f"{inbox}/{table}")
    for batch_name in _list_batch_names(spark, list(roots.values())) or ["empty"]:
        for table, root in roots.items():
            if folders.exists(spark, f"{root}/delivery={batch_name}"):
                folders.move(
                    spark,
                    f"{root}/delivery={batch_name}",
                    f"{inbox}/{table}/{batch_name}",
                )
        yield batch_name
