"""A partitioned Parquet table that applies each named commit exactly once."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stridesieve.sources import folders
from stridesieve.sources.tables import (
    rebalance_for_write,
    list_partition_values,
    read_partitions,
    replace_partitions,
    write_partitions,
)


@dataclass(frozen=True)
class CommitLog:
    """Tracks completed commits with one marker file per commit."""

    spark: SparkSession
    path: str

    def __contains__(self, name: str) -> bool:
        return folders.exists(self.spark, self._marker(name))

    def add(self, name: str) -> None:
        folders.write_note(self.spark, self._marker(name))

    def names(self) -> list[str]:
        return folders.list_names(self.spark, self.path)

    def _marker(self, name: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
            raise ValueError(
                f"{name!r} is no plain name of letters, digits, '_', '.' and '-'"
            )
        return f"{self.path}/{name}"


@dataclass(frozen=True)
class StoredTable:
    """A single-writer table that supports read-modify-write updates.

    ``<path>/data`` is a regular partitioned Parquet directory. Each commit is first written in full
    to ``<path>/staged``. New partitions are then moved into place and existing ones are overwritten
    from the staged data. An interrupted run therefore either leaves the table unchanged or leaves
    everything the next run needs to complete the commit.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_column: str
    sort_by: Sequence[str] = ()

    @property
    def ledger(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/applied")

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        return self._read(self._data, partitions)

    def partitions_of(self, rows: DataFrame) -> list[object]:
        """Return the distinct partition values in ``rows``."""
        return [
            row[0] for row in rows.select(self.partition_column).distinct().collect()
        ]

    def finish_staged(self) -> None:
        """Complete any staged commit left by an interrupted run."""
        marker = folders.read_marker(self.spark, f"{self._staged}/_change")
        if marker:
            commit_id, to_replace = json.loads(marker)
            if commit_id not in self.ledger:
                self._publish(commit_id, to_replace)

    def begin(self, commit_id: str) -> bool:
        """Recover any staged commit, then return whether ``commit_id`` has yet to be applied."""
        self.finish_staged()
        return commit_id not in self.ledger

    def commit(
        self, commit_id: str, rows: DataFrame, partitions: Iterable[object]
    ) -> None:
        """Overwrite ``partitions`` with ``rows``. Call only after :meth:`begin` returns True."""
        column = self.partition_column
        expected = set(map(str, partitions))
        rebalanced = rebalance_for_write(rows, column)
        write_partitions(
            rebalanced, self._staged, [column], self.sort_by, keep_others=False
        )
        if (
            unexpected := list_partition_values(self.spark, self._staged, column)
            - expected
        ):
            raise ValueError(
                f"{commit_id} has rows outside its partitions, in {sorted(unexpected)}"
            )
        to_replace = sorted(
            expected & list_partition_values(self.spark, self._data, column)
        )
        folders.write_note(
            self.spark, f"{self._staged}/_change", json.dumps([commit_id, to_replace])
        )
        self._publish(commit_id, to_replace)

    @property
    def _data(self) -> str:
        return f"{self.path}/data"

    @property
    def _staged(self) -> str:
        return f"{self.path}/staged"

    def _read(self, path: str, partitions: Iterable[object] | None) -> DataFrame:
        return read_partitions(
            self.spark, path, self.schema, self.partition_column, partitions
        )

    def _publish(self, commit_id: str, to_replace: list[str]) -> None:
        spark, column = self.spark, self.partition_column
        folders.make_folder(spark, self._data)
        for value in list_partition_values(spark, self._staged, column) - set(
            to_replace
        ):
            name = f"{column}={value}"
            folders.move(spark, f"{self._staged}/{name}", f"{self._data}/{name}")
        if to_replace:
            rows = self._read(self._staged, to_replace)
            replace_partitions(rows, self._data, column, to_replace, self.sort_by)
        self.ledger.add(commit_id)
