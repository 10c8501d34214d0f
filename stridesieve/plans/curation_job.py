"""Batch job that turns three JSON Lines feeds into three Parquet tables and a validation summary."""

from __future__ import annotations

import logging
import tomllib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from stridesieve.operators.alignment import curate_validated, sort_for_storage
from stridesieve.operators.normalize import normalize_customers
from stridesieve.operators.skew import fits_broadcast
from stridesieve.operators.validation import write_validated
from stridesieve.quality.profiles import build_headline_metrics, row_count
from stridesieve.schemas import ACCELEROMETER, CUSTOMERS, OUTPUT_SCHEMAS, STEP_TRAINER
from stridesieve.settings import DEFAULTS, Settings, parse_job_arguments
from stridesieve.sources import folders
from stridesieve.sources.feeds import read_feed
from stridesieve.sources.tables import store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CurationResult:
    """The output tables of a run."""

    customers_parsed: DataFrame
    accelerometer_validated: DataFrame
    validation_summary: DataFrame
    curated: DataFrame

    @property
    def headline_metrics(self) -> DataFrame:
        """The run's five row count metrics, computed from the output tables."""
        total = self.validation_summary.filter("metric = 'total_rows'")
        return build_headline_metrics(
            row_count(self.customers_parsed, "customers"),
            total.selectExpr("row_count AS accelerometer_raw"),
            row_count(self.accelerometer_validated, "accelerometer_validated"),
            row_count(self.curated, "curated"),
        )


def run_curation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
    run_id: str | None = None,
) -> CurationResult:
    """Load, validate and curate the feeds in ``input_dir``, overwriting the tables in ``output_dir``.

    To resume an interrupted run, pass the same ``run_id``: tables it already completed are skipped.
    Any other run rewrites every table.
    """
    job = CurationJob(
        spark, input_dir, output_dir, settings, run_id or uuid.uuid4().hex
    )
    list(job.steps())
    return CurationResult(**{name: job.read(name) for name in OUTPUT_SCHEMAS})


def run_from_file(
    spark: SparkSession,
    settings_file: str,
    run_id: str | None = None,
    **overrides: object,
) -> CurationResult:
    """Run the job with ``input_dir``, ``output_dir`` and any settings loaded from a TOML file.

    Keyword arguments with the same names override the values in the file.
    """
    config = tomllib.loads(folders.read_text(spark, settings_file)) | overrides
    return run_curation(spark, *parse_job_arguments(config), run_id)


class CurationJob:
    """A single attempt at a curation run. Each feed's JSON is parsed at most once."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        settings: Settings,
        run_id: str,
    ):
        self.spark = spark
        self.output_dir = output_dir
        self.settings = settings
        self._signature = repr((run_id, input_dir, settings))
        # Fail fast on a missing feed, before any table is overwritten.
        self._customers = read_feed(spark, input_dir, CUSTOMERS)
        self._events = read_feed(spark, input_dir, ACCELEROMETER)
        self._readings = read_feed(spark, input_dir, STEP_TRAINER)

    def steps(self) -> Iterator[str]:
        """Write the tables in order, yielding each table's name once it is complete.

        A complete table has a marker file identifying the run that wrote it. Overwriting the table
        also deletes the marker, so a partial write is never treated as complete. Once a table is
        rewritten, all downstream tables are rewritten too.
        """
        writers = {
            "customers_parsed": self._write_customers,
            "accelerometer_validated": self._write_validated,
            "curated": self._write_curated,
        }
        resuming = True
        for name, write in writers.items():
            path = f"{self.output_dir}/{name}"
            resuming = (
                resuming
                and folders.read_marker(self.spark, f"{path}/_run") == self._signature
            )
            if not resuming:
                write(path)
                folders.write_note(self.spark, f"{path}/_run", self._signature)
            log.info("%s %s", "kept" if resuming else "wrote", path)
            yield name

    def read(self, name: str) -> DataFrame:
        """Read an output table by name."""
        return self.spark.read.schema(OUTPUT_SCHEMAS[name]).parquet(
            f"{self.output_dir}/{name}"
        )

    def _write_customers(self, path: str) -> None:
        store(normalize_customers(self._customers, self.settings), path)

    def _write_validated(self, path: str) -> None:
        customers = self.read("customers_parsed")
        with _cache_if_reread(
            self._events, is_reread=not fits_broadcast(customers)
        ) as events:
            summary = write_validated(events, customers, path, self.settings).report
        store(summary, f"{self.output_dir}/validation_summary")

    def _write_curated(self, path: str) -> None:
        validated = self.read("accelerometer_validated")
        customers = self.read("customers_parsed")
        with _cache_if_reread(self._readings) as readings:
            write_curated(
                curate_validated(validated, customers, readings, self.settings), path
            )


@contextmanager
def _cache_if_reread(feed: DataFrame, is_reread: bool = True) -> Iterator[DataFrame]:
    """Cache a large feed while a salted join scans it more than once, as JSON is costly to parse.

    Unlike an intermediate table, the cache leaves no unconsented rows behind.
    """
    if is_reread and not fits_broadcast(feed):
        feed.persist(StorageLevel.DISK_ONLY)
    try:
        yield feed
    finally:
        feed.unpersist()


def write_curated(curated: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write curated rows sorted by device and time using the given save mode, and read them back."""
    return store(sort_for_storage(curated), path, mode)


def read_curated(spark: SparkSession, pattern: str) -> DataFrame:
    """Read curated rows from the Parquet files or directories that match a glob pattern."""
    return spark.read.schema(OUTPUT_SCHEMAS["curated"]).parquet(
        *folders.resolve_input_paths(spark, pattern)
    )
