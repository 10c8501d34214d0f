"""Shared streaming utilities: sources, late-data handling, deduplication and sinks.

A stream reads the Parquet files that arrive under ``<inbox>/<table>``. Files must arrive in
``received_epoch`` order. All stream output, including the checkpoint, is stored under one output
directory; restarting with the same directory resumes from the checkpoint.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from stridesieve.functions.times import DAY, arrival_delay
from stridesieve.schemas import TABLE_SCHEMAS

MAX_DELAY_SECONDS = DAY

# An on-time row's event time lags that of any earlier arrival by less than the maximum delay, so
# a watermark of that duration bounds the state without dropping on-time rows.
WATERMARK = f"{MAX_DELAY_SECONDS} seconds"

# Defaults for configs that are not set on the session.
STREAM_DEFAULTS = {
    # Keep state on disk rather than on the heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for metrics adds a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No output depends on the watermark advancing, so no-data micro-batches only add overhead.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MIN_CLUSTER_PARTITIONS = 200

_QUERY_START_LOCK = threading.Lock()


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that lists files recursively, regardless of modification time.

    By default, Spark would skip a file that was written a week before it was moved in.
    """
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")


def read_table_stream(
    spark: SparkSession,
    inbox: str,
    table: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table's incoming files as a stream, using its declared schema."""
    reader = (
        create_file_stream_reader(spark)
        .options(**(options or {}))
        .schema(TABLE_SCHEMAS[table])
    )
    return reader.parquet(f"{inbox}/{table}")


def is_on_time(timestamp_col: str) -> Column:
    """Return whether the arrival delay is in [0, MAX_DELAY_SECONDS); null if a time is missing."""
    delay = arrival_delay(timestamp_col)
    return (delay >= 0) & (delay < MAX_DELAY_SECONDS)


def deduplicate_stream(
    stream_df: DataFrame,
    timestamp_col: str,
    keys: Sequence[str],
    pre_deduplicate: bool = False,
) -> DataFrame:
    """Keep the first row to arrive per timestamp and key, with a watermark on ``timestamp_col``.

    A streaming ``dropDuplicates`` shuffles all duplicates of a key to one task. To limit this skew,
    ``pre_deduplicate`` first deduplicates within each Arrow batch, at the cost of a Python step.
    """
    keys = [timestamp_col, *keys]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column(
                "_row", pa.arange(0, batch.num_rows)
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    input_df = (
        stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
        if pre_deduplicate
        else stream_df
    )
    return input_df.withWatermark(timestamp_col, WATERMARK).dropDuplicates(keys)


def start_append_stream(
    stream_df: DataFrame, output_dir: str, name: str, every: str | None
) -> StreamingQuery:
    """Append a stream to ``<output_dir>/<name>`` as Parquet, with exactly-once semantics."""
    writer = stream_df.writeStream.format("parquet").option(
        "path", f"{output_dir}/{name}"
    )
    return _start_query(
        stream_df.sparkSession, writer, f"{output_dir}/checkpoints/{name}", every
    )


def for_each_batch(
    stream_df: DataFrame,
    output_dir: str,
    batch_handler: Callable[[str, DataFrame], None],
    every: str | None,
    stateful: bool = True,
) -> StreamingQuery:
    """Call ``batch_handler`` with each micro-batch's zero-padded ID and its new or updated rows.

    Args:
        stateful: False if the stream uses no state store, which saves a pass over each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Spark needs every partition of a stateful batch computed, even if the handler skips it.
            if stateful:
                batch_df.write.format("noop").mode("append").save()
            batch_handler(f"{batch_id:09d}", batch_df)
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start_query(
        stream_df.sparkSession, writer, f"{output_dir}/checkpoints/batches", every
    )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query with ``every`` as its trigger interval, or with ``availableNow`` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _stream_settings(spark):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the streaming configs during query startup. The query keeps a copy for its lifetime."""
    with _QUERY_START_LOCK:
        original_conf = {
            key: spark.conf.get(key, None)
            for key in [*STREAM_DEFAULTS, SHUFFLE_PARTITIONS_SETTING]
        }
        try:
            for key, default in STREAM_DEFAULTS.items():
                spark.conf.set(key, original_conf[key] or default)
            spark.conf.set(SHUFFLE_PARTITIONS_SETTING, _get_state_partitions(spark))
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def _get_state_partitions(spark: SparkSession) -> int:
    """Return the number of state store partitions for a new stream.

    The number cannot change later, and each partition adds a commit to every batch. The session
    config takes precedence. Otherwise, use one partition per core in local mode, and on a cluster
    enough to cover executors that may not have started yet.
    """
    sc = spark.sparkContext
    min_partitions = 1 if sc.master.startswith("local") else MIN_CLUSTER_PARTITIONS
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None)
        or max(sc.defaultParallelism, min_partitions)
    )
