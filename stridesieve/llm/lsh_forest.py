"""A MinHash LSH forest over a whole corpus (Bawa, Condie and Ganesan, 2005).

Each tree labels a shingle set with a few MinHash digits, packed into one integer so that the sorted
labels form a trie. Two sets with Jaccard similarity ``s`` share a ``k``-digit prefix with
probability ``s ** k``. Matching starts at the leaves and shortens the prefixes, one tree at a time,
until the collision probability of a pair at the threshold reaches the target recall. If shortening
a tree's prefix would create a hot bucket, e.g. from boilerplate, other trees are shortened first.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    xxhash64,
)

from stridesieve.llm.batches import mix64
from stridesieve.llm.joins import split_by_bloom_filter
from stridesieve.operators.skew import lookup_join
from stridesieve.sources.scratch import materialize

MAX_DIGITS = 8
MIN_HOT_BUCKET_PAIRS = 10_000
_SHINGLE_BATCH_SIZE = 512


class MinHashLabels:
    """Maps a shingle set to one 64-bit label per tree, packed from ``digits`` MinHash values."""

    def __init__(self, trees: int, digits: int, seed: int):
        self.digit_bits = 64 // digits
        self._shifts = np.arange(digits, dtype=np.uint64)[::-1] * np.uint64(
            self.digit_bits
        )
        rng = np.random.default_rng(seed)
        self._multipliers = rng.integers(0, 1 << 32, (trees, digits, 1), np.uint32) | 1

    def __call__(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        signatures = np.full(
            (len(sets), *self._multipliers.shape[:2]), 0xFFFFFFFF, np.uint32
        )
        for signature, shingles in zip(signatures, sets):
            values = shingles.astype(np.uint32) | 1
            for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
                permuted = (
                    self._multipliers * values[start : start + _SHINGLE_BATCH_SIZE]
                )
                np.minimum(signature, permuted.min(axis=2), out=signature)
        digits = mix64(signatures.astype(np.uint64)) >> np.uint64(64 - self.digit_bits)
        return (digits << self._shifts).sum(axis=2).view(np.int64)


class LshForest:
    """The forest's hash functions and the range of prefix lengths needed for its target recall."""

    def __init__(self, threshold: float, recall: float, trees: int, seed: int = 0):
        self.threshold = threshold
        self.recall = recall
        self.trees = trees
        depths = [
            k for k in range(1, MAX_DIGITS - 1) if self.recall_at([k] * trees) >= recall
        ]
        if not 0 < threshold <= 1 or not depths:
            raise ValueError(
                f"{trees} trees can't reach recall {recall} at threshold {threshold}"
            )
        self.min_depth = max(depths[-1] - 1, 1)
        self.max_depth = depths[-1] + 2
        self.labels = MinHashLabels(trees, self.max_depth, seed)

    def recall_at(self, depths: Sequence[int]) -> float:
        """Return the probability that a pair at the threshold collides in any tree at its depth."""
        return 1 - math.prod(1 - self.threshold**depth for depth in depths)

    def shorten(self, pairs: Mapping[tuple[int, int], float], n_sets: int) -> list[int]:
        """Choose each tree's prefix length from the candidate pair counts per tree and depth.

        The cost uses only the order of magnitude of the pairs a step adds, so that no single pair
        biases the choice and thereby its own probability of being found.
        """
        depths = [self.max_depth] * self.trees

        def cost(tree: int) -> tuple[int, int]:
            new_pairs = pairs.get((tree, depths[tree] - 1), 0) - pairs.get(
                (tree, depths[tree]), 0
            )
            return (
                int(new_pairs / max(n_sets, MIN_HOT_BUCKET_PAIRS)).bit_length(),
                -depths[tree],
            )

        while self.recall_at(depths) < self.recall:
            eligible_trees = (
                tree for tree, depth in enumerate(depths) if depth > self.min_depth
            )
            depths[min(eligible_trees, key=cost)] -= 1
        return depths

    def shared_nodes(self, sets: DataFrame) -> tuple[DataFrame, int]:
        """Return the members of all non-singleton nodes, and the size of the largest node.

        ``sets`` has one row per distinct shingle set, with its ``labels``. Each row is emitted once
        per ``node`` it shares with other sets, with the node's ``size``. No pairs are generated.
        """
        other_cols = [name for name in sets.columns if name != "labels"]
        leaves = sets.select(*other_cols, posexplode("labels").alias("tree", "label"))
        tries = materialize(self._tries(leaves), "lsh-tries")
        depths = self.shorten(self._pairs_by_depth(tries), sets.count())
        node = xxhash64("tree", self._prefix(lit(depths)[col("tree")])).alias("node")
        nodes = tries.groupBy(node).agg(F.sum("count").alias("size")).filter("size > 1")
        nodes = materialize(nodes, "lsh-nodes")
        members, _ = split_by_bloom_filter(
            leaves.select(*other_cols, node), nodes.select("node")
        )
        members = lookup_join(materialize(members, "lsh-members"), nodes, on=["node"])
        return members, nodes.agg(F.max("size")).first()[0] or 0

    def _tries(self, leaves: DataFrame) -> DataFrame:
        """Return each tree's sorted labels and their counts, pruning singleton branches."""
        branch = Window.partitionBy(self._prefix(lit(self.min_depth)), "tree")
        counts = leaves.groupBy("tree", "label").count()
        pruned = counts.withColumn("in_branch", F.sum("count").over(branch)).filter(
            "in_branch > 1"
        )
        return pruned.drop("in_branch").sortWithinPartitions("tree", "label")

    def _pairs_by_depth(self, tries: DataFrame) -> dict[tuple[int, int], float]:
        depths = explode(sequence(lit(self.min_depth), lit(self.max_depth)))
        nodes = tries.withColumn("depth", depths)
        nodes = nodes.groupBy("tree", "depth", self._prefix(col("depth")))
        sizes = nodes.agg(F.sum("count").cast("double").alias("size"))
        pair_counts = sizes.groupBy("tree", "depth").agg(
            expr("sum(size * (size - 1) / 2)")
        )
        return {(tree, depth): count for tree, depth, count in pair_counts.collect()}

    def _prefix(self, depth: Column) -> Column:
        dropped_bits = (self.max_depth - depth) * self.labels.digit_bits
        return call_function("shiftright", col("label"), dropped_bits)
