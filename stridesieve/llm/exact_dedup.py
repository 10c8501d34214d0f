"""Exact deduplication using an extendible hash index on shared storage.

A directory maps the leading bits of a text's hash key to a bucket, and keeps doubling while any
bucket exceeds its capacity and can be split (Fagin et al., 1979). Each bucket is a key range
processed by one task. The task chains texts with the same key and compares their bytes, so a hash
collision never merges distinct texts.

Splitting cannot separate duplicates of the same text. A bucket that remains over capacity is spread
across overflow pages, each with its own task, and only one representative of each text per page is
shuffled for the final comparison.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    expr,
    inline,
    octet_length,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from stridesieve.llm.corpus import (
    WHITESPACE,
    doc_key,
    doc_id_from_key,
    get_shuffle_partitions,
    text_or_empty,
)
from stridesieve.llm.joins import join_lookup, apply_dedup_decisions
from stridesieve.operators.projection import with_column_no_pushdown
from stridesieve.sources import folders
from stridesieve.sources.scratch import materialize, scratch_path

# The directory is collected and broadcast, so it is capped at 2 ** MAX_DEPTH slots.
MAX_DEPTH = 20
EXTRA_DEPTH = 3
MIN_PAGE_BYTES = 256 << 10
MAX_PAGE_BYTES = 256 << 20
ROW_BYTES = 64

_ENTRY_COLUMNS = (
    "page int, key long, link int, overflows boolean, is_head boolean, "
    "doc_key struct<unnamed: boolean, id: long, text_hash: long>, "
    "keep_id long, group_size long, text_sha256 string, text string"
)


@dataclass(frozen=True)
class Bucket:
    """A range of keys sharing a ``depth``-bit ``prefix``. ``load`` is its data size in bytes."""

    prefix: int
    depth: int
    load: int


def grow_directory(loads: Sequence[int], capacity: int) -> list[Bucket]:
    """Return the bucket for each directory slot, given the load per key prefix at maximum depth."""
    max_depth = len(loads).bit_length() - 1
    cum_loads = [0, *accumulate(loads)]

    def make_bucket(prefix: int, depth: int) -> Bucket:
        width = 1 << (max_depth - depth)
        return Bucket(
            prefix, depth, cum_loads[(prefix + 1) * width] - cum_loads[prefix * width]
        )

    directory, depth = [make_bucket(0, 0)], 0
    while depth < max_depth and any(entry.load > capacity for entry in directory):
        depth += 1
        doubled = (entry for entry in directory for _ in range(2))
        directory = [
            make_bucket(slot, depth) if entry.load > capacity else entry
            for slot, entry in enumerate(doubled)
        ]
    return directory


def normalized_text() -> Column:
    """Return the text with each run of ASCII whitespace collapsed to a single space."""
    return regexp_replace(
        text_or_empty(), rf"[{WHITESPACE}](?:[{WHITESPACE}]+|(?<! ))", " "
    )


@dataclass(frozen=True)
class HashIndex:
    """An extendible hash index stored at ``path``, created by :meth:`build`."""

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str | None = None,
        page_bytes: int | None = None,
        key_bits: int = 63,
    ) -> HashIndex:
        """Index every row by its normalized text.

        Args:
            path: A new directory accessible to all executors. Defaults to a location under the
                checkpoint directory.
            page_bytes: Page capacity in bytes, which limits the text per task. By default, derived
                from the data size per shuffle partition.
            key_bits: Hash key width. Fewer bits lengthen the collision chains but do not change
                the results.
        """
        spark = documents.sparkSession
        index = cls(spark, path or scratch_path(spark, "hash-index"))
        if folders.exists(spark, index.path):
            raise FileExistsError(index.path)
        hashed_df = _with_hash_key(documents, key_bits)
        layout = _plan_pages(hashed_df, page_bytes, key_bits)
        folders.write_note(spark, f"{index.path}/directory.json", json.dumps(layout))
        paged_df = index._with_page(hashed_df, layout).repartitionById(
            layout["pages"], "page"
        )
        _build_collision_chains(paged_df).write.parquet(f"{index.path}/pages")
        return index

    def groups(self) -> DataFrame:
        """Return each indexed row with its duplicate group.

        Columns: ``doc_id``, ``keep_id`` (the group's smallest ID), ``group_size``, ``kept``,
        ``text_sha256`` and ``doc_key``. Exactly one row per group is kept, even if the smallest ID
        is duplicated. A row with a null ID is kept only if all IDs in its group are null. Null and
        empty texts form one group; whitespace-only texts normalize to one space and form another.
        """
        entries = self._entries()
        cross_page_groups = (
            entries.filter("overflows AND is_head")
            .groupBy("key", "text")
            .agg(
                F.min(struct("doc_key", "page"))["page"].alias("first_page"),
                F.min("keep_id").alias("keep_id"),
                F.sum("group_size").alias("group_size"),
                collect_list(struct("page", "link")).alias("places"),
            )
            .select("key", "first_page", "keep_id", "group_size", inline("places"))
        )
        merged_overflow = (
            entries.filter("overflows")
            .drop("keep_id", "group_size")
            .join(cross_page_groups, ["page", "key", "link"])
            .withColumn("is_head", expr("is_head AND page = first_page"))
            .drop("first_page")
        )
        return (
            entries.filter("NOT overflows")
            .unionByName(merged_overflow)
            .withColumns({"doc_id": doc_id_from_key("doc_key"), "kept": col("is_head")})
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256", "doc_key")
        )

    def find(self, documents: DataFrame) -> DataFrame:
        """Look up documents, returning ``doc_id``, ``is_indexed`` and the matching ``keep_id``.

        The index doesn't retain the texts, so lookups match on SHA-256 instead of comparing bytes.
        """
        probes = documents.select(
            doc_key(), sha2(normalized_text(), 256).alias("text_sha256")
        )
        canonical_df = (
            self.groups().filter("kept").select("text_sha256", "keep_id", "kept")
        )
        joined_df = join_lookup(
            materialize(probes, "probes"), canonical_df, ["text_sha256"], "left"
        )
        is_indexed = col("kept").isNotNull().alias("is_indexed")
        return joined_df.select(
            doc_id_from_key("doc_key").alias("doc_id"), is_indexed, "keep_id"
        )

    def _entries(self) -> DataFrame:
        return self.spark.read.schema(_ENTRY_COLUMNS).parquet(f"{self.path}/pages")

    def _with_page(self, df: DataFrame, layout: dict) -> DataFrame:
        schema = "buckets array<struct<slot: long, slots: long, first_page: int, pages: int>>"
        directory = (
            self.spark.read.schema(schema)
            .json(f"{self.path}/directory.json")
            .select(inline("buckets"))
            .withColumn("slot", explode(expr("sequence(slot, slot + slots - 1)")))
        )
        slot = shiftright("key", layout["key_bits"] - layout["depth"])
        # Use a deterministic salt so that a task retry assigns each row to the same page.
        salt = pmod(xxhash64("doc_key", spark_partition_id()), col("pages"))
        return (
            df.withColumn("slot", slot)
            .join(broadcast(directory), "slot")
            .withColumn("page", (col("first_page") + salt).cast("int"))
            .select("page", (col("pages") > 1).alias("overflows"), *df.columns)
        )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest ID."""
    return apply_dedup_decisions(documents, HashIndex.build(documents).groups())


def _with_hash_key(documents: DataFrame, key_bits: int) -> DataFrame:
    df = with_column_no_pushdown(
        documents.select(doc_key(), text_or_empty()), "normal", normalized_text()
    )
    key = shiftrightunsigned(xxhash64("normal"), 64 - key_bits)
    return df.select("doc_key", key.alias("key"), col("normal").alias("text"))


def _plan_pages(df: DataFrame, page_bytes: int | None, key_bits: int) -> dict:
    """Build the directory from the load per key prefix and assign page IDs in key order."""
    prefix_bits = min(MAX_DEPTH, key_bits)
    ranges = df.groupBy(shiftright("key", key_bits - prefix_bits).alias("prefix"))
    ranges = ranges.agg(
        F.sum(octet_length("text").cast("long") + ROW_BYTES).alias("load")
    )
    ranges = materialize(ranges, "key-loads")
    total_bytes = ranges.agg(F.sum("load")).first()[0] or 0
    partition_bytes = total_bytes * 5 // (4 * get_shuffle_partitions(df))
    capacity = page_bytes or min(max(partition_bytes, MIN_PAGE_BYTES), MAX_PAGE_BYTES)

    max_depth = min(prefix_bits, (total_bytes // capacity).bit_length() + EXTRA_DEPTH)
    loads = dict(
        ranges.groupBy(shiftright("prefix", prefix_bits - max_depth))
        .sum("load")
        .collect()
    )
    directory = grow_directory(
        [loads.get(slot, 0) for slot in range(1 << max_depth)], capacity
    )

    depth = len(directory).bit_length() - 1
    buckets = []
    next_page = 0
    for bucket in dict.fromkeys(directory):
        slots = 1 << (depth - bucket.depth)
        pages = max(1, -(-bucket.load // capacity))
        buckets.append(
            {
                "slot": bucket.prefix * slots,
                "slots": slots,
                "first_page": next_page,
                "pages": pages,
            }
        )
        next_page += pages
    return {
        "key_bits": key_bits,
        "depth": depth,
        "pages": next_page,
        "buckets": buckets,
    }


def _build_collision_chains(paged_df: DataFrame) -> DataFrame:
    """Within each page, rank the distinct texts that share a hash key and group duplicates."""
    chain_window = Window.partitionBy("key", "page").orderBy("text")
    dedup_window = Window.partitionBy("key", "page", "text").orderBy("doc_key")
    group_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    entries = paged_df.sortWithinPartitions("key", "page", "text", "doc_key").select(
        "page",
        "key",
        dense_rank().over(chain_window).alias("link"),
        "overflows",
        (row_number().over(dedup_window) == 1).alias("is_head"),
        "doc_key",
        F.min(doc_id_from_key("doc_key")).over(group_window).alias("keep_id"),
        count("*").over(group_window).alias("group_size"),
        sha2("text", 256).alias("text_sha256"),
        "text",
    )
    return entries.withColumn(
        "text", when(col("overflows") & col("is_head"), col("text"))
    )
