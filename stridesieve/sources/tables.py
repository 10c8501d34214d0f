"""Read and write Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stridesieve.schemas import TABLE_SCHEMAS
from stridesieve.sources import folders


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the Parquet files or directories that match a glob, inferring the schema."""
    return spark.read.parquet(*folders.resolve_input_paths(spark, pattern))


def store(rows: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``rows`` as Parquet with the given save mode and read the table back."""
    rows.write.mode(mode).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def rebalance_for_write(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance so that small partitions are written as one file and large ones as several."""
    return rows.hint("rebalance", *columns)


def write_partitioned(
    rows: DataFrame, path: str, partition_column: str, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite an entire partitioned Parquet table and read it back."""
    write_partitions(rows, path, [partition_column], sort_by, keep_others=False)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_partitions(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    sort_by: Sequence[str] = (),
    keep_others: bool = True,
) -> None:
    """Overwrite the partitions in ``rows``, or the entire table if ``keep_others`` is False."""
    writer = rows.sortWithinPartitions(*columns, *sort_by).write.partitionBy(*columns)
    overwrite_mode = "dynamic" if keep_others else "static"
    writer.mode("overwrite").option("partitionOverwriteMode", overwrite_mode).parquet(
        path
    )


def replace_partitions(
    rows: DataFrame,
    path: str,
    column: str,
    values: Iterable[object],
    sort_by: Sequence[str] = (),
) -> None:
    """Overwrite the partitions in ``values`` with ``rows``, leaving other partitions untouched.

    Spark's dynamic overwrite skips partitions that receive no rows. Any that still contain their
    old files after the write are cleared by overwriting them with an empty DataFrame.
    """
    spark = rows.sparkSession
    old_files = {
        partition_path: folders.find_any_file(spark, partition_path)
        for partition_path in _list_partition_paths(spark, path, column, values)
    }
    write_partitions(rows, path, [column], sort_by)
    for partition_path, old_file in old_files.items():
        if old_file and folders.exists(spark, old_file):
            rows.drop(column).limit(0).write.mode("overwrite").parquet(partition_path)


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: str,
    column: str,
    values: Iterable[object] | None = None,
) -> DataFrame:
    """Read the partitions in ``values`` (all by default) without listing files in the others."""
    if values is None:
        paths = [path] if folders.exists(spark, path) else []
    else:
        paths = _list_partition_paths(spark, path, column, values)
    parsed_schema = StructType.fromDDL(schema)
    if not paths:
        return (
            spark.range(0)
            .select(lit(None).cast(parsed_schema).alias("row"))
            .select("row.*")
        )
    reader = spark.read.schema(parsed_schema).option("basePath", path)
    return reader.parquet(*paths).select(*parsed_schema.names)


def list_partition_values(spark: SparkSession, path: str, column: str) -> set[str]:
    """Return a table's partition values as they appear in the directory names."""
    prefix = f"{column}="
    names = folders.list_names(spark, path)
    return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}


def _list_partition_paths(
    spark: SparkSession, path: str, column: str, values: Iterable[object]
) -> list[str]:
    existing_values = list_partition_values(spark, path, column) & set(map(str, values))
    return [f"{path}/{column}={value}" for value in sorted(existing_values)]
