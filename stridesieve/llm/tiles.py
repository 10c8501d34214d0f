"""Exact verification of the sets that share an LSH node, without shuffling candidate pairs.

Each set is assigned to the *block* of its largest node, and hot nodes are split into several
blocks. A task verifies a *tile*: either one block, or the members of two blocks that share a node.
Every candidate pair therefore falls in exactly one tile, and no tile is larger than two blocks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from stridesieve.llm.corpus import get_shuffle_partitions
from stridesieve.llm.shingles import build_shingle_sets
from stridesieve.operators.skew import lookup_join
from stridesieve.sources.scratch import materialize

MAX_BLOCK_SHINGLES = 1 << 19
MAX_BLOCK_TEXTS = 1024
MIN_BLOCK_TEXTS = 64
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two texts match when the Jaccard similarity of their ``width``-word shingles is at least
    ``threshold``. ``recall`` is the probability of finding a pair exactly at the threshold. More
    similar pairs are much less likely to be missed.
    """

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.9999
    trees: int = 32


def assign_blocks(
    members: DataFrame, components: DataFrame | None = None, hubs_only: bool = False
) -> DataFrame:
    """Assign each set that shares a node a ``block`` and the ``partners`` blocks to compare with.

    Args:
        components: ``set_id`` and ``root``. Sets with the same root do not need to be compared.
        hubs_only: Compare a node's blocks only with its first block, which takes linear time.
    """
    buckets = members.groupBy("set_id", "n_shingles").agg(
        F.max(struct("size", "node"))["node"].alias("home"),
        collect_list("node").alias("nodes"),
    )
    if components is None:
        buckets = buckets.withColumn("clan", lit(None).cast("long"))
    else:
        buckets = buckets.join(
            components.selectExpr("set_id", "xxhash64(root) AS clan"), "set_id", "left"
        )
    buckets = materialize(
        buckets.withColumn("home", coalesce("clan", "home")), "lsh-homes"
    )

    block = xxhash64("home", pmod(xxhash64("set_id"), col("blocks"))).alias("block")
    assignments = lookup_join(
        buckets, _find_hot_buckets(buckets), on=["home"], how="left"
    )
    assignments = assignments.select(
        "set_id", block, "clan", explode("nodes").alias("node")
    )
    distinct_blocks = sort_array(collect_set(struct("block", "clan"))).alias("met")
    node_blocks = materialize(
        assignments.groupBy("node").agg(distinct_blocks).filter("size(met) > 1"),
        "lsh-meetings",
    )

    partners_sql = "filter(met, other -> (other.clan = clan) IS NOT TRUE).block"
    if hubs_only:
        partners_sql = (
            f"if(block = met[0].block, {partners_sql}, slice({partners_sql}, 1, 1))"
        )
    own_block = expr("if(clan IS NULL, array(block), array())")
    partners = array_union(own_block, flatten(collect_set(expr(partners_sql)))).alias(
        "partners"
    )
    joined = lookup_join(assignments, node_blocks, on=["node"], how="left")
    return joined.groupBy("set_id", "block", "clan").agg(partners).drop("clan")


def _find_hot_buckets(buckets: DataFrame) -> DataFrame:
    bucket_size = F.sum(
        greatest("n_shingles", lit(MAX_BLOCK_SHINGLES // MAX_BLOCK_TEXTS))
    )
    # This many blocks yield about one tile per shuffle partition.
    target_blocks = lit(math.isqrt(2 * get_shuffle_partitions(buckets)))
    blocks_for_parallelism = least(ceil(count("*") / MIN_BLOCK_TEXTS), target_blocks)
    n_blocks = greatest(
        ceil(bucket_size / MAX_BLOCK_SHINGLES), blocks_for_parallelism
    ).alias("blocks")
    return materialize(
        buckets.groupBy("home").agg(n_blocks).filter("blocks > 1"), "lsh-crowds"
    )


def verify_tile(
    tile: pa.Table, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left and right row indices of matching pairs, and their exact similarity."""
    sets = build_shingle_sets(tile["text"].combine_chunks(), similarity.width)
    block = tile["block"].to_numpy()
    partner = tile["partner"].to_numpy()
    left = np.flatnonzero(block <= partner)
    right = np.flatnonzero(block >= partner)
    sizes = np.array(list(map(len, sets)))
    intersection_sizes = _count_common_shingles(sets, left, right)
    jaccard = intersection_sizes / (
        sizes[left, None] + sizes[right] - intersection_sizes
    )
    is_match = jaccard >= similarity.threshold
    rows, columns = np.nonzero(
        np.triu(is_match, 1) if block[0] == partner[0] else is_match
    )
    return left[rows], right[columns], jaccard[rows, columns]


def _count_common_shingles(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of shared shingles."""
    set_indices = np.repeat(np.arange(len(sets), dtype=np.int32), list(map(len, sets)))
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_run_start = np.ones(len(order) + 1, bool)
    is_run_start[1:-1] = np.diff(shingles[order]) != 0
    is_shared = ~(is_run_start[:-1] & is_run_start[1:])
    set_indices = set_indices[order[is_shared]]
    columns = np.cumsum(is_run_start[:-1][is_shared]) - 1

    intersection_sizes = np.zeros((len(left), len(right)))
    n_columns = columns[-1] + 1 if len(columns) else 0
    chunk_size = max(_MATRIX_CELLS // len(sets), 1)
    for offset in range(0, n_columns, chunk_size):
        start, stop = np.searchsorted(columns, [offset, offset + chunk_size])
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - offset)), np.float32
        )
        incidence[set_indices[start:stop], columns[start:stop] - offset] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes


def links_per_text(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return the link count and component root of each text that has a match in this tile.

    ``links`` counts the rows it matches. ``root`` is the lowest set id in its connected component.
    """
    tile = tile.sort_by("set_id")
    left, right, _ = verify_tile(tile, similarity)
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, src, tile["copies"].to_numpy()[dst])

    roots = np.arange(len(tile))
    while np.any(roots[left] != roots[right]):
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    set_ids = tile["set_id"]
    return pa.table(
        {"set_id": set_ids, "links": link_counts, "root": set_ids.take(roots)}
    ).filter(link_counts > 0)
