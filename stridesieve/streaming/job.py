"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import KW_ONLY, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stridesieve.settings import DEFAULTS, Settings
from stridesieve.streaming.runtime import read_table_stream, await_queries


@dataclass(frozen=True)
class StreamJob(ABC):
    """A job that processes new files in ``inbox`` and writes results to ``output_dir``.

    Attributes:
        source_options: Options for Spark's file source. ``maxBytesPerTrigger`` splits a backlog
            into several batches so that state can be evicted between them, and ``maxFileAge``
            bounds the list of seen files. Both require file timestamps to follow arrival order.
    """

    spark: SparkSession
    inbox: str
    output_dir: str
    _: KW_ONLY
    settings: Settings = DEFAULTS
    source_options: Mapping[str, str] = field(default_factory=dict)

    @abstractmethod
    def start(self, every: str | None = None) -> list[StreamingQuery]:
        """Start or resume the job. With a trigger interval like ``"1 minute"``, run until stopped."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results written so far."""

    def catch_up(self) -> None:
        """Process everything that has arrived since the last run, then stop."""
        await_queries(self.start())

    def _arrivals(self, table_name: str) -> DataFrame:
        return read_table_stream(
            self.spark, self.inbox, table_name, self.source_options
        )
