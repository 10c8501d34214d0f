"""Four data quality checks for phone events. Each can be run independently."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, count_if, expr, isnull

from stridesieve.functions.rules import any_null, axes_in_range
from stridesieve.operators.consent import count_pairings, join_customer_records
from stridesieve.operators.projection import (
    unpivot_metrics,
    expand_duplicates,
    min_row_per_key,
    create_single_row_df,
)
from stridesieve.schemas import AXES
from stridesieve.settings import DEFAULTS, Settings
from stridesieve.sources.tables import store


class CheckResult(NamedTuple):
    """The rows that passed, and a report (``metric``, ``row_count``) of the rejected rows."""

    rows: DataFrame
    report: DataFrame


@dataclass(frozen=True)
class Check:
    """A lazily evaluated check. :meth:`stored` computes its rows and report in a single pass.

    Attributes:
        outcomes: The input rows, with any columns needed to evaluate the check.
        passing: Transforms ``outcomes`` into the rows that pass.
        losses: Named aggregates over ``outcomes`` that count rejected rows, one per metric.
    """

    outcomes: DataFrame
    passing: Callable[[DataFrame], DataFrame]
    losses: Sequence[Column]

    @property
    def rows(self) -> DataFrame:
        return self.passing(self.outcomes)

    @property
    def report(self) -> DataFrame:
        return unpivot_metrics(self.outcomes.agg(*self.losses))

    def stored(self, path: str) -> CheckResult:
        """Overwrite ``path`` with the passing rows, counting rejected rows during the write.

        The metrics are observed in the write stage. Spark counts each task in a job's final stage
        only once, so they stay exact when tasks are retried.
        """
        observation = Observation()
        valid_df = store(
            self.passing(self.outcomes.observe(observation, *self.losses)), path
        )
        return CheckResult(
            valid_df,
            unpivot_metrics(
                create_single_row_df(valid_df.sparkSession, observation.get, "bigint")
            ),
        )


def check_nulls(events: DataFrame) -> Check:
    """Drop events with a null axis. NaN is not treated as null."""
    has_null_axis = any_null(AXES)
    rejected_count = count_if(has_null_axis).alias("null_axis_rows")
    return Check(events, lambda df: df.filter(~has_null_axis), [rejected_count])


def check_range(events: DataFrame, settings: Settings = DEFAULTS) -> Check:
    """Keep events whose axes are all within the configured limits.

    An event with a null axis is always dropped, but is counted only if another axis is out of range.
    """
    in_range = axes_in_range(settings)
    rejected_count = count_if(~in_range).alias("out_of_range_rows")
    return Check(events, lambda df: df.filter(in_range), [rejected_count])


def check_duplicates(events: DataFrame, settings: Settings = DEFAULTS) -> Check:
    """Deduplicate by key, keeping the row with the lowest (x, y, z). NaN, then null, sort last."""
    keys = settings.key_columns
    sort_cols = []
    for name in tie_breakers(events, keys):
        sort_cols += [isnull(name).alias(f"_no_{name}"), name]
    deduplicated = min_row_per_key(events, keys, sort_cols, count("*").alias("_copies"))
    rejected_count = expr("sum(_copies - 1) AS duplicate_rows")
    return Check(deduplicated, lambda df: df.select(*events.columns), [rejected_count])


def check_consent(
    events: DataFrame, customers: DataFrame, settings: Settings = DEFAULTS
) -> Check:
    """Keep each event once per customer record whose consent covers it; count rejected pairs."""

    def select_consented(joined: DataFrame) -> DataFrame:
        consented = joined.filter("consent_verdict = 'kept'")
        return expand_duplicates(consented, "pairings").select(*events.columns)

    rejected_counts = [count_pairings("no_consent"), count_pairings("pre_consent")]
    return Check(
        join_customer_records(events, customers, settings),
        select_consented,
        rejected_counts,
    )


def tie_breakers(events: DataFrame, keys: list[str]) -> list[str]:
    """Return the non-key columns used to order duplicates: the axes first, then the rest."""
    return [
        name for name in dict.fromkeys([*AXES, *events.columns]) if name not in keys
    ]
