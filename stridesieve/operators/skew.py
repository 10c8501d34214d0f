"""Skew-aware joins and ranking.

Hot keys are detected by sampling. Their rows are spread across salt buckets (the ``_piece``
column), each a fraction of a shuffle partition, and matching lookup rows are replicated for every
salt. Sampling affects only partitioning: results always match the unsalted operation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from stridesieve.operators.projection import min_row_per_key

SAMPLE_FRACTION = 0.01
MIN_SAMPLES_PER_SALT = 2
SALTS_PER_PARTITION = 4
MAX_SALTS = 100_000
MAX_STREAM_SALTS = 64


@dataclass(frozen=True)
class DeferredDedup:
    """A DataFrame with a pending deduplication by key.

    Deduplication keeps the lowest row by ``order`` and sums the ``counts`` columns. Deferring it to
    :func:`lookup_join` lets it share a shuffle with the join. Broadcast joins need no shuffle, so
    it can then share the shuffle of a later join on ``next_join``. Those columns must come from
    ``keys`` or the lookups, and the lookups must then contain no duplicate rows.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str] = ()
    counts: Sequence[str] = ()
    next_join: Sequence[str] = ()

    def merged(self) -> DataFrame:
        """Deduplicate to one row per key. Null keys are grouped together."""
        sums = [F.sum(name).alias(name) for name in self.counts]
        if self.order:
            return min_row_per_key(self.rows, self.keys, self.order, *sums)
        if sums:
            return self.rows.groupBy(*self.keys).agg(*sums)
        return self.rows.select(*self.keys).distinct()


def to_dataframe(facts: DataFrame | DeferredDedup) -> DataFrame:
    """Return ``facts`` as a DataFrame, applying any deferred deduplication."""
    return facts.merged() if isinstance(facts, DeferredDedup) else facts


def estimated_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def lookup_join(
    facts: DataFrame | DeferredDedup,
    *lookups: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
    broadcast: bool = True,
    known_hot: Sequence[DataFrame | None] = (),
) -> DataFrame:
    """Join ``facts`` to each lookup in turn (inner or left), spreading hot keys across tasks.

    Lookups are broadcast if they all fit the threshold. Otherwise they share one salted shuffle of
    the facts. For streams every key is salted, since any key may become hot later.

    Args:
        census: DataFrame to sample for hot keys when ``facts`` is expensive to recompute. Usually
            its raw source table.
        broadcast: If false, even small lookups are shuffled. Useful for a join that runs
            repeatedly, where every run would otherwise collect and broadcast them again.
        known_hot: Precomputed :func:`detect_hot_keys` result for ``on``, used instead of sampling.
    """
    if broadcast and all(map(fits_broadcast, lookups)):
        if isinstance(facts, DeferredDedup) and _can_defer_dedup(facts, on, how):
            return _join_then_deduplicate(facts, lookups, on)
        return _join_lookups(
            to_dataframe(facts), map(F.broadcast, lookups), on, how, broadcast
        )
    if isinstance(facts, DeferredDedup):
        if set(on) <= set(facts.keys):
            return _deduplicate_then_join(facts, lookups, on, how, broadcast)
        facts, census = facts.merged(), facts.rows
    if facts.isStreaming:
        return _salted_stream_join(facts, lookups, on, how, broadcast)
    (hot,) = known_hot or detect_hot_keys(facts if census is None else census, on)
    return salted_join(facts, *lookups, on=on, how=how, hot=hot, broadcast=broadcast)


def salted_join(
    facts: DataFrame,
    *lookups: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None,
    broadcast: bool = True,
) -> DataFrame:
    """Join ``facts`` to each lookup, salting the hot keys found by :func:`detect_hot_keys`."""
    if hot is None:
        return _join_lookups(facts, lookups, on, how, broadcast)
    return _join_on_salt(_add_salt(facts, on, hot), lookups, on, how, hot, broadcast)


def flag_first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``is_first``, true for exactly one row per key: the first by ``order_by``.

    Hot keys are ranked per salt bucket first, so only each bucket's first row goes to a single task.
    """

    def is_first_within(*partition_cols: Column | str) -> Column:
        return (
            row_number().over(
                Window.partitionBy(*keys, *partition_cols).orderBy(*order_by)
            )
            == 1
        )

    (hot,) = detect_hot_keys(rows, keys)
    if hot is None:
        return rows.withColumn("is_first", is_first_within())
    is_first_in_bucket = col("is_first")
    return (
        _add_salt(rows, keys, hot)
        .withColumn("is_first", is_first_within("_piece"))
        .withColumn(
            "is_first",
            is_first_in_bucket
            & is_first_within(when(~is_first_in_bucket, col("_piece"))),
        )
        .drop("_piece")
    )


def detect_hot_keys(
    rows: DataFrame,
    *key_sets: Sequence[str],
    derive_keys: Callable[[DataFrame], DataFrame] | None = None,
    row_count: int | None = None,
) -> list[DataFrame | None]:
    """Return the hot key hashes and their salt counts for each set of key columns.

    An entry is None if no key is hot or the table is too small for skew to matter. A key is hot if
    it exceeds one salt bucket, so there are fewer than ``MAX_SALTS`` hot keys regardless of data
    size. This bounds the data collected to the driver here and broadcast later.

    Args:
        derive_keys: Computes the key columns. Applied only to the sampled rows.
        row_count: The number of rows, if known. Avoids counting the sample, which would make Spark
            scan cached rows a second time.
    """
    if fits_broadcast(rows):
        return [None] * len(key_sets)
    spark = rows.sparkSession
    total_salts = min(SALTS_PER_PARTITION * _get_shuffle_partitions(rows), MAX_SALTS)

    sample = rows.sample(SAMPLE_FRACTION, seed=1)
    sample = derive_keys(sample) if derive_keys else sample
    hashes = posexplode(array(*(xxhash64(*keys) for keys in key_sets)))
    counts = (
        sample.select(hashes.alias("set", "_key_hash"))
        .groupBy("set", "_key_hash")
        .count()
    )
    if row_count is None:
        sample_size = counts.select(F.sum("count") / len(key_sets)).scalar()
    else:
        sample_size = lit(row_count * SAMPLE_FRACTION)
    samples_per_salt = greatest(sample_size / total_salts, lit(MIN_SAMPLES_PER_SALT))
    num_salts = ceil(col("count") / samples_per_salt).alias("_pieces")
    hot = counts.select("set", "_key_hash", num_salts).filter("_pieces > 1").toArrow()

    hot_per_key_set = (
        hot.filter(pc.field("set") == i).drop_columns("set")
        for i in range(len(key_sets))
    )
    return [
        spark.createDataFrame(table) if table.num_rows else None
        for table in hot_per_key_set
    ]


def _can_defer_dedup(dedup: DeferredDedup, on: Sequence[str], how: str) -> bool:
    """Return whether deduplication can follow the join.

    All duplicates of a row must match the same lookup rows, and no deduplication key may be hot.
    """
    if not (dedup.next_join and how == "inner" and set(on) <= set(dedup.keys)):
        return False
    return detect_hot_keys(dedup.rows.dropna(subset=list(on)), dedup.keys)[0] is None


def _join_then_deduplicate(
    dedup: DeferredDedup, lookups: Sequence[DataFrame], on: Sequence[str]
) -> DataFrame:
    """Broadcast join the lookups, then repartition by the next join's keys and deduplicate."""
    joined = _join_lookups(
        dedup.rows, map(F.broadcast, lookups), on, "inner", broadcast=True
    )
    lookup_cols = (name for lookup in lookups for name in lookup.columns)
    keys = list(dict.fromkeys([*dedup.next_join, *dedup.keys, *lookup_cols]))
    return replace(dedup, rows=joined.repartition(*dedup.next_join), keys=keys).merged()


def _deduplicate_then_join(
    dedup: DeferredDedup,
    lookups: Sequence[DataFrame],
    on: Sequence[str],
    how: str,
    broadcast: bool,
) -> DataFrame:
    """Deduplicate and join with a single shuffle on the join key. Duplicates get the same salt.

    That shuffle has no map-side aggregation, so the few heavily duplicated keys are deduplicated
    before it.
    """
    rows, keys = dedup.rows, dedup.keys
    hot_join_keys, hot_dedup_keys = detect_hot_keys(rows, on, keys)
    if hot_dedup_keys is not None:
        with_counts = _with_salt_counts(rows, keys, hot_dedup_keys)
        pre_deduplicated = replace(
            dedup, rows=with_counts.filter("_pieces > 1")
        ).merged()
        rows = (
            with_counts.filter("_pieces = 1")
            .select(*pre_deduplicated.columns)
            .union(pre_deduplicated)
        )

    partition_cols = list(on)
    if hot_join_keys is not None:
        rows = _add_salt(rows, on, hot_join_keys, by=keys)
        partition_cols.append("_piece")
    group_cols = list(dict.fromkeys([*partition_cols, *keys]))
    deduplicated = replace(
        dedup, rows=rows.repartition(*partition_cols), keys=group_cols
    ).merged()
    if hot_join_keys is None:
        return _join_lookups(deduplicated, lookups, on, how, broadcast)
    return _join_on_salt(deduplicated, lookups, on, how, hot_join_keys, broadcast)


def _join_lookups(
    facts: DataFrame,
    lookups: Iterable[DataFrame],
    on: Sequence[str],
    how: str,
    broadcast: bool,
) -> DataFrame:
    for lookup in lookups:
        facts = facts.join(lookup if broadcast else lookup.hint("merge"), list(on), how)
    return facts


def _salted_stream_join(
    stream: DataFrame,
    lookups: Iterable[DataFrame],
    on: Sequence[str],
    how: str,
    broadcast: bool,
) -> DataFrame:
    num_salts = min(_get_shuffle_partitions(stream), MAX_STREAM_SALTS)
    salt = pmod(xxhash64(spark_partition_id(), *stream.columns), num_salts)
    all_salts = expr(f"explode(sequence(0L, {num_salts - 1})) AS _piece")
    replicated = (lookup.select("*", all_salts) for lookup in lookups)
    salted = stream.withColumn("_piece", salt)
    return _join_lookups(salted, replicated, [*on, "_piece"], how, broadcast).drop(
        "_piece"
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    conf = rows.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))


def _join_on_salt(
    salted: DataFrame,
    lookups: Iterable[DataFrame],
    on: Sequence[str],
    how: str,
    hot: DataFrame,
    broadcast: bool,
) -> DataFrame:
    # Cast lookup keys to the fact key types, as equal numbers of different types hash differently.
    keys = [col(key).try_cast(salted.schema[key].dataType) for key in on]
    all_salts = expr("explode(sequence(0L, _pieces - 1)) AS _piece")
    replicated = (
        _with_salt_counts(lookup, keys, hot).select(*lookup.columns, all_salts)
        for lookup in lookups
    )
    return _join_lookups(salted, replicated, [*on, "_piece"], how, broadcast).drop(
        "_piece"
    )


def _with_salt_counts(
    rows: DataFrame, keys: Sequence[Column | str], hot: DataFrame
) -> DataFrame:
    hashed = rows.withColumn("_key_hash", xxhash64(*keys))
    return hashed.join(F.broadcast(hot), "_key_hash", "left").fillna(1, ["_pieces"])


def _add_salt(
    rows: DataFrame,
    keys: Sequence[str],
    hot: DataFrame,
    by: Sequence[str] | None = None,
) -> DataFrame:
    """Add the salt column ``_piece``.

    Rows with equal ``by`` values get the same salt. Without ``by``, duplicates may get different ones.
    """
    # Unlike a random number, the partition id doesn't depend on row order, so a retried task
    # assigns the same salts.
    hash_cols = by or [spark_partition_id(), *rows.columns]
    salt = pmod(xxhash64(*hash_cols), col("_pieces"))
    return _with_salt_counts(rows, keys, hot).select(
        *rows.columns, salt.alias("_piece")
    )
