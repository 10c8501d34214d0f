"""A self-join of documents by the Jaccard similarity of their word shingles.

Texts with identical shingle sets are deduplicated first, regardless of group size. An LSH forest
then finds candidates among the distinct sets, which are verified on the full sets in tiles (pairs
of blocks). A tile returns one row per text, with its link count and one edge that keeps its cluster
connected.

Verifying a large group of near-duplicates would take quadratic time. Its members are therefore
pre-clustered in linear time, and pairs within a pre-cluster are skipped. Results are unaffected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    row_number,
    sort_array,
)

from stridesieve.llm.batches import arrow_schema, to_list_array, map_slices
from stridesieve.llm.corpus import doc_key, doc_id_from_key, text_or_empty
from stridesieve.llm.joins import apply_dedup_decisions, split_by_bloom_filter
from stridesieve.llm.lsh_forest import LshForest
from stridesieve.llm.shingles import build_shingle_sets
from stridesieve.llm.tiles import (
    SimilarityConfig,
    assign_blocks,
    links_per_text,
    verify_tile,
)
from stridesieve.operators.components import find_connected_components
from stridesieve.operators.projection import union_all
from stridesieve.operators.skew import lookup_join
from stridesieve.sources.scratch import materialize

CROWD = 4096
CONSENSUS_TEXTS = 9


@dataclass(frozen=True)
class JaccardJoin:
    """The candidates that :func:`jaccard_join` found, ready to be verified."""

    _similarity: SimilarityConfig
    _texts: DataFrame
    _rows: DataFrame
    _sets: DataFrame
    _members: DataFrame
    _largest_node: int

    def classes(self, count_links: bool = True) -> DataFrame:
        """Assign each input row to a cluster, a connected component of the similarity graph.

        Columns: ``doc_id``; ``class_id``, the smallest id in the cluster; ``class_size``;
        ``copy_of``, the smallest id with the same shingles; ``kept``, true for the cluster's first
        id and text; ``doc_key``; and with ``count_links``, ``n_links``, the number of other rows
        similar to this one, including duplicates.
        """
        if self._largest_node <= CROWD:
            edges = self._verified(assign_blocks(self._members))
        else:
            preclusters = self._cliques() if count_links else self._connected_crowds()
            edges = union_all(
                preclusters, self._verified(assign_blocks(self._members, preclusters))
            )

        link_counts = edges.groupBy("set_id").agg(F.sum("links").alias("links"))
        roots = find_connected_components(edges.select("set_id", "root")).toDF(
            "set_id", "root"
        )
        sets = self._sets.join(link_counts, "set_id", "left").join(
            roots, "set_id", "left"
        )
        sets = sets.select(
            "set_id",
            "copies",
            col("doc_key").alias("first_copy"),
            coalesce("root", "set_id").alias("root"),
            expr("coalesce(links, 0) + copies - 1").alias("n_links"),
        )
        sets = materialize(sets, "linked-sets")
        clusters = sets.groupBy("root").agg(
            F.min("first_copy").alias("first"), F.sum("copies").alias("class_size")
        )
        sets = lookup_join(sets, clusters, on=["root"])
        return lookup_join(self._rows, sets, on=["set_id"]).select(
            doc_id_from_key("doc_key").alias("doc_id"),
            doc_id_from_key("first").alias("class_id"),
            "class_size",
            doc_id_from_key("first_copy").alias("copy_of"),
            (col("doc_key") == col("first")).alias("kept"),
            "doc_key",
            *(["n_links"] if count_links else []),
        )

    def pairs(self) -> DataFrame:
        """Return each similar pair of distinct sets once: ``left_id``, ``right_id``, ``jaccard``.

        A shingle set is identified by the ``copy_of`` of its rows. Unlike :meth:`classes`, the
        output is quadratic in the size of a near-duplicate group.
        """
        similarity = self._similarity
        key_type = self._rows.schema["doc_key"].dataType.simpleString()
        schema = f"one {key_type}, other {key_type}, jaccard double"
        pa_schema = arrow_schema(schema)

        def list_pairs(tile: pa.Table) -> pa.Table:
            left, right, jaccard = verify_tile(tile, similarity)
            keys = tile["doc_key"]
            return pa.table(
                [keys.take(left), keys.take(right), jaccard], schema=pa_schema
            )

        pairs = self._tiles(assign_blocks(self._members)).applyInArrow(
            list_pairs, schema
        )
        ordered_keys = {"low": least("one", "other"), "high": greatest("one", "other")}
        return pairs.withColumns(ordered_keys).select(
            doc_id_from_key("low").alias("left_id"),
            doc_id_from_key("high").alias("right_id"),
            "jaccard",
        )

    def _with_texts(self, sets: DataFrame) -> DataFrame:
        """Add each set's representative ``text`` and ``copies``, without shuffling other texts."""
        sets = materialize(sets.join(self._sets, "set_id"), "candidates")
        candidate_texts, _ = split_by_bloom_filter(self._texts, sets.select("doc_key"))
        return candidate_texts.dropDuplicates(["doc_key"]).join(sets, "doc_key")

    def _tiles(self, blocks: DataFrame) -> GroupedData:
        return (
            self._with_texts(blocks.filter("size(partners) > 0"))
            .withColumn("partner", explode("partners"))
            .select("doc_key", "set_id", "copies", "text", "block", "partner")
            .withColumn("tile", sort_array(array("block", "partner")))
            .groupBy("tile")
        )

    def _verified(self, blocks: DataFrame) -> DataFrame:
        similarity = self._similarity

        def summarize(tile: pa.Table) -> pa.Table:
            return links_per_text(tile, similarity)

        schema = "set_id binary, links long, root binary"
        return materialize(
            self._tiles(blocks).applyInArrow(summarize, schema), "verified-links"
        )

    def _connected_crowds(self) -> DataFrame:
        """Find pre-clusters of sets connected through links to the first block of an LSH node."""
        blocks = assign_blocks(
            self._members.filter(col("size") > CROWD // 4), hubs_only=True
        )
        roots = find_connected_components(
            self._verified(blocks).select("set_id", "root")
        )
        large_roots = (
            roots.groupBy("root")
            .count()
            .filter(col("count") > CROWD // 4)
            .select("root")
        )
        return lookup_join(roots.toDF("set_id", "root"), large_roots, on=["root"])

    def _cliques(self) -> DataFrame:
        """Find fully connected pre-clusters, and count each set's ``links`` within its clique.

        Jaccard distance satisfies the triangle inequality, so two sets within half the maximum
        distance of their group's consensus set are guaranteed to be linked.
        """
        width = self._similarity.width

        def build_consensus(batch: pa.RecordBatch) -> dict:
            samples = (
                build_shingle_sets(texts.values, width) for texts in batch["texts"]
            )
            return {
                "consensus": [
                    _majority_shingles(sets).view(np.int64) for sets in samples
                ]
            }

        def score_texts(batch: pa.RecordBatch) -> dict:
            centres = (
                value.values.to_numpy().view(np.uint64) for value in batch["consensus"]
            )
            return {
                "jaccard": list(
                    map(_jaccard, build_shingle_sets(batch["text"], width), centres)
                )
            }

        large_node_members = self._members.filter(col("size") > CROWD // 4)
        group_ids = large_node_members.groupBy("node").agg(
            F.min("set_id").alias("crowd")
        )
        groups_by_set = lookup_join(large_node_members, group_ids, on=["node"]).groupBy(
            "set_id"
        )
        texts = self._with_texts(groups_by_set.agg(F.min("crowd").alias("crowd")))

        rank = row_number().over(Window.partitionBy("crowd").orderBy("set_id"))
        samples = texts.withColumn("place", rank).filter(
            col("place") <= CONSENSUS_TEXTS
        )
        samples = samples.groupBy("crowd").agg(collect_list("text").alias("texts"))
        centres = map_slices(
            samples, build_consensus, "consensus array<long>", ["crowd"], "texts", 256
        )
        scored = lookup_join(texts, materialize(centres, "consensus"), on=["crowd"])
        scored = map_slices(
            scored, score_texts, "jaccard double", ["set_id", "copies", "crowd"]
        )
        members = scored.filter(
            col("jaccard") > (1 + self._similarity.threshold) / 2 + 1e-9
        )
        members = materialize(members, "cliques")
        totals = members.groupBy("crowd").agg(
            F.min("set_id").alias("root"), F.sum("copies").alias("total")
        )
        cliques = lookup_join(members, totals, on=["crowd"])
        return cliques.selectExpr("set_id", "total - copies AS links", "root")


def jaccard_join(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> JaccardJoin:
    """Find near-duplicate candidates among ``documents``.

    A text shorter than the shingle width only matches texts with the same words, so null, empty
    and blank texts form one cluster. Repeated rows count as duplicates of each other. Shingles are
    compared by 64-bit hashes.
    """
    forest = LshForest(similarity.threshold, similarity.recall, similarity.trees)
    compute_labels = forest.labels

    def compute_signatures(batch: pa.RecordBatch) -> dict:
        sets = build_shingle_sets(batch["text"], similarity.width)
        offsets = np.arange(len(sets) + 1) * similarity.trees
        return {
            "set_id": [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            "n_shingles": list(map(len, sets)),
            "labels": to_list_array(compute_labels(sets).ravel(), offsets),
        }

    texts = documents.select(doc_key(), text_or_empty())
    schema = "set_id binary, n_shingles long, labels array<long>"
    rows = materialize(
        map_slices(texts, compute_signatures, schema, ["doc_key"]), "minhash-rows"
    )
    sets = rows.groupBy("set_id", "n_shingles").agg(
        F.min("doc_key").alias("doc_key"),
        count("*").alias("copies"),
        first("labels").alias("labels"),
    )
    sets = materialize(sets, "minhash-sets")
    members, max_node_size = forest.shared_nodes(
        sets.select("set_id", "n_shingles", "labels")
    )
    rows, sets = rows.select("doc_key", "set_id"), sets.select(
        "set_id", "doc_key", "copies"
    )
    return JaccardJoin(similarity, texts, rows, sets, members, max_node_size)


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each cluster of near-duplicates."""
    clusters = jaccard_join(documents, similarity).classes(count_links=False)
    return apply_dedup_decisions(
        documents, clusters.withColumnRenamed("class_size", "group_size")
    )


def _majority_shingles(sets: list[np.ndarray]) -> np.ndarray:
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    return shingles[2 * counts > len(sets)]


def _jaccard(one: np.ndarray, other: np.ndarray) -> float:
    intersection_size = len(np.intersect1d(one, other, assume_unique=True))
    return intersection_size / (len(one) + len(other) - intersection_size)
