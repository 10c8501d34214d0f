"""Joins that keep texts out of shuffles and hot keys out of single tasks. All are built-in SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from stridesieve.llm.corpus import doc_key, get_shuffle_partitions
from stridesieve.operators.skew import fits_broadcast
from stridesieve.sources.scratch import materialize

FILTER_WORDS = 1 << 20
FILTER_PROBES = 3


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup to ``facts`` (inner or left), however many of them share one key.

    A lookup that passes the size check is broadcast. Otherwise the facts are salted by their
    ``doc_key``, and each lookup row is repeated for just the salts that its key occurs with.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(on), how)
    salted = facts.withColumn(
        "_salt", pmod(xxhash64("doc_key"), get_shuffle_partitions(facts))
    )
    repeated = salted.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted.join(repeated, [*on, "_salt"], how).drop("_salt")


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The rows that may match one of ``keys`` on its columns, and those that certainly don't.

    Neither part is shuffled. The keys are broadcast as a Bloom filter of at most ``FILTER_WORDS``
    64-bit words; too many keys for it only make the first part larger.
    """
    hashed = xxhash64(*keys.columns)
    word = pmod(hashed, FILTER_WORDS).alias("_word")
    bits = lit(0).cast("long")
    for probe in range(FILTER_PROBES):
        position = pmod(shiftright(hashed, 32 + 6 * probe), 64).cast("int")
        bits = bits.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), position))
    words = keys.groupBy(word).agg(bit_or(bits).alias("_bits"))
    probed = rows.select("*", word).join(broadcast(words), "_word", "left")
    may_match = coalesce(col("_bits").bitwiseAND(bits) == bits, lit(False))
    return (
        probed.filter(may_match).select(*rows.columns),
        probed.filter(~may_match).select(*rows.columns),
    )


def drop_documents(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose ``doc_key`` isn't in ``dropped``. Only rows that may go are shuffled."""
    dropped = materialize(dropped.select("doc_key").distinct(), "dropped-documents")
    suspects, others = split_by_bloom_filter(_wrap_in_struct(documents), dropped)
    return others.union(suspects.join(dropped, "doc_key", "left_anti")).select("row.*")


def apply_dedup_decisions(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Apply a deduplication's ``verdicts``: ``doc_key``, ``group_size`` and ``kept`` of each row.

    Rows with equal id and text are in one group, and the least by its other columns stands for
    them. Only rows that may be in a group are shuffled.
    """
    grouped = verdicts.filter("group_size > 1").groupBy("doc_key")
    affected = materialize(
        grouped.agg(bool_or("kept").alias("one_stays")), "grouped-documents"
    )
    suspects, others = split_by_bloom_filter(
        _wrap_in_struct(documents), affected.select("doc_key")
    )
    other_columns = to_json(col("row").dropFields("text"))
    rank = row_number().over(Window.partitionBy("doc_key").orderBy(other_columns))
    survivors = (
        suspects.withColumn("rank", rank)
        .filter("rank = 1")
        .join(affected.filter(~col("one_stays")), "doc_key", "left_anti")
    )
    return others.union(survivors.drop("rank")).select("row.*")


def _wrap_in_struct(documents: DataFrame) -> DataFrame:
    """Each row as one value, where its column names can't clash with any other."""
    return documents.select(doc_key(), struct("*").alias("row"))
