"""Incremental ingestion of the JSON Lines feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from stridesieve.functions.rules import any_null
from stridesieve.operators.projection import union_all
from stridesieve.schemas import FEEDS, Feed
from stridesieve.sources.feeds import to_lines_with_file_name, parse_lines
from stridesieve.streaming.job import StreamJob
from stridesieve.streaming.runtime import start_append_stream, create_file_stream_reader


class LandingIngestJob(StreamJob):
    """Parses each file in ``<inbox>/<feed>`` and appends it exactly once to ``<output_dir>/<feed>``.

    Files may arrive in any order. A large one may be a ``file_name=<name>`` directory of part files.
    """

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        return [
            start_append_stream(self._rows(feed), self.output_dir, feed.name, every)
            for feed in FEEDS
        ]

    def table(self, feed: Feed) -> DataFrame:
        """Return a feed's ingested rows with their source ``file_name``."""
        reader = self.spark.read.schema(f"{feed.ddl}, file_name string")
        return reader.parquet(f"{self.output_dir}/{feed.name}")

    def read(self) -> DataFrame:
        """Return counts of ingested rows and rows missing a required field, per feed and file."""
        return union_all(
            *(
                self.table(feed)
                .groupBy(lit(feed.name).alias("feed"), "file_name")
                .agg(
                    count("*").alias("row_count"),
                    count_if(any_null(feed.required_columns)).alias("incomplete_rows"),
                )
                for feed in FEEDS
            )
        )

    def _rows(self, feed: Feed) -> DataFrame:
        reader = create_file_stream_reader(self.spark).options(**self.source_options)
        lines = to_lines_with_file_name(reader.text(f"{self.inbox}/{feed.name}"))
        return parse_lines(lines, feed).select(*feed.columns, "file_name")
