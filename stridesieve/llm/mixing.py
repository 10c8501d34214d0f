"""Mix sources to target weights by weighted sampling without replacement.

Each source is first repeated for as many full epochs as fit into its target. For the remainder,
each document gets an exponential sampling key scaled by its quality weight (Efraimidis and
Spirakis, 2006), and documents are selected in key order until their total size reaches the target.

The cumulative sum has two levels, to avoid sorting a whole source in one task. Keys are grouped
into bins of equal logarithmic width, and only the bin where the target is reached is summed per
document. The density of a key's logarithm is at most 1/e regardless of the weights, so each level
holds O(sqrt(n)) of the n rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    octet_length,
    regexp_count,
    regexp_replace,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stridesieve.llm.corpus import WHITESPACE, doc_key, doc_id_from_key, text_or_empty
from stridesieve.llm.joins import join_lookup
from stridesieve.operators.projection import with_column_no_pushdown
from stridesieve.sources.scratch import materialize

MIN_QUALITY = 1e-3
_ROW_BITS = 33


def word_count() -> Column:
    """Count the words in the text, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(f"[^{WHITESPACE}]+")).cast("long")


def prose_quality() -> Column:
    """Return a weight in [0, 1] that falls steeply with the fraction of markup and digits."""
    prose = regexp_replace(text_or_empty(), r"[#-&*+/-9<->@\[-`{-~]+", "")
    return F.pow(try_divide(octet_length(prose), octet_length(text_or_empty())), 8)


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with null last."""
    order = col("source").asc_nulls_last()
    sources = documents.select(col("source").cast("string")).distinct()
    ordered = sources.repartitionByRange(order).sortWithinPartitions(order)
    ordered = ordered.select(
        "source",
        spark_partition_id().alias("part"),
        (monotonically_increasing_id() % (1 << _ROW_BITS)).alias("place"),
    )
    ordered = materialize(ordered, "sources")
    offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    partition_offsets = (
        ordered.groupBy("part").count().select("part", offset.alias("before"))
    )
    weight_index = ((col("before") + col("place")) % len(weights)).cast("int")
    weight = lit([float(value) for value in weights])[weight_index].alias("weight")
    return ordered.join(broadcast(partition_offsets), "part").select("source", weight)


@dataclass(frozen=True)
class MixResult:
    """The sampling result of :func:`mix_sources`."""

    _documents: DataFrame
    _drawn: DataFrame
    _quotas: DataFrame
    _draw: Column
    _bin: Column

    def report(self) -> DataFrame:
        """Return one row per document with its ``size``, ``copies`` and total size ``taken``.

        ``source``, ``source_size`` and ``target`` describe its source.
        """
        return self._with_copies(self._drawn).select(
            doc_id_from_key("doc_key").alias("doc_id"),
            "size",
            "source_size",
            "target",
            (col("size") * col("copies")).alias("taken"),
            when(~col("origin.unnamed"), col("origin.name")).alias("source"),
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row, unchanged, once per sampled copy."""
        df = self._documents.select(
            doc_key(), _origin(), self._draw.alias("draw"), struct("*").alias("row")
        )
        exploded_copies = explode(array_repeat(lit(0), col("copies")))
        return self._with_copies(df).select("row", exploded_copies).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        is_sampled = (self._bin < col("last_bin")) | (col("draw") <= col("last_draw"))
        copies = col("epochs") + when(is_sampled, 1).otherwise(0)
        return with_column_no_pushdown(
            join_lookup(df, self._quotas, ["origin"]), "copies", copies.cast("int")
        )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: float = 3,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> MixResult:
    """Allocate a token budget across sources by weight, and sample whole documents to fill it.

    Each source is within half a document of its target. Sampling is deterministic given the ids,
    texts and seed. Rows with the same id and text share a sampling key and are selected together.
    Null is treated as a regular source. Texts without words have size 0 and follow the same rules.

    Args:
        weights: ``source`` and ``weight``. Sources without a positive weight are excluded.
        budget: Total size of the mix; defaults to the corpus size.
        max_epochs: Caps each target at this multiple of its source's size. The excess is
            redistributed to the other sources.
        size: A document's token count; defaults to :func:`word_count`.
        quality: A document's sampling weight, clamped to at least ``MIN_QUALITY``; defaults to
            :func:`prose_quality`.
    """
    sampling_key = _exponential_key(
        prose_quality() if quality is None else quality, seed
    )
    size = greatest((word_count() if size is None else size).cast("long"), lit(0))
    keyed = documents.select(
        doc_key(), _origin(), size.alias("size"), sampling_key.alias("draw")
    )
    keyed = materialize(keyed, "mix-draws")
    key_bin = floor(log("draw") * math.ceil(math.sqrt(keyed.count() + 1) / 4))

    weights = weights.groupBy(_origin()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = (
        keyed.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "origin", "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
    )
    targets = _with_targets(materialize(sources, "mix-sources"), budget, max_epochs)
    cutoffs = _compute_cutoffs(keyed.withColumn("bin", key_bin), targets)
    quotas = materialize(targets.join(cutoffs, "origin", "left"), "mix-quotas")
    return MixResult(documents, keyed, quotas, sampling_key, key_bin)


def _origin() -> Column:
    """Return the source as a null-safe join key."""
    source = col("source").cast("string")
    name = coalesce(source, lit(""))
    return struct(source.isNull().alias("unnamed"), name.alias("name")).alias("origin")


def _exponential_key(quality: Column, seed: int) -> Column:
    uniform = (shiftrightunsigned(xxhash64(lit(seed), doc_key()), 12) + 0.5) / 2.0**52
    weight = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(MIN_QUALITY))
    return -log(uniform) / least(weight, lit(1e100))


def _with_targets(
    sources: DataFrame, budget: float | None, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` size, split into full ``epochs`` and a ``remainder``."""
    size = col("source_size")
    weight = col("weight")
    max_target = size * float(max_epochs)
    if budget is None:
        budget = sources.agg(F.sum(size)).first()[0] or 0

    scale = 0.0
    while True:
        is_capped = weight * scale > max_target
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, max_target)), F.sum(when(~is_capped, weight))
        ).first()
        next_scale = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            break
        scale = next_scale

    target = least(max_target, weight * scale)
    epochs = coalesce(floor(try_divide(target, size)), lit(0))
    remainder = target - epochs * size
    return sources.withColumns(
        {"target": target, "epochs": epochs, "remainder": remainder}
    )


def _compute_cutoffs(binned: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the cutoff bin (``last_bin``) and key (``last_draw``) for each source's remainder."""

    def preceding_size(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("origin").orderBy(order_col)
        ) - col("size")

    cutoff_bins = (
        binned.groupBy("origin", "bin")
        .agg(F.sum("size").alias("size"))
        .join(targets.select("origin", "remainder"), "origin")
        .withColumn("room", col("remainder") - preceding_size("bin"))
        .filter("room > 0 AND room <= size")
        .select("origin", "bin", "room")
    )
    within_budget = col("before") + col("size") / 2 <= col("room")
    return (
        join_lookup(binned, materialize(cutoff_bins, "mix-bins"), ["origin", "bin"])
        .groupBy("origin", "bin", "room", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("before", preceding_size("draw"))
        .groupBy("origin", col("bin").alias("last_bin"))
        .agg(F.max(when(within_budget, col("draw"))).alias("last_draw"))
    )
