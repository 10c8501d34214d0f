"""Exchange clustering of words into classes (Kneser and Ney, 1993; Uszkoreit and Brants, 2008).

Each word is removed from its class and reassigned to the one that maximises the likelihood of the
class bigram model. The most frequent words (the core vocabulary) are clustered sequentially on a
small bigram matrix to initialise the classes. Spark then aggregates each word's neighbour class
counts over the full bigram table, and tasks reassign the words in parallel.

Word 0 is the end-of-text token and the only member of class 0. Core word ids follow in descending
order of frequency. Counts are stored and shuffled in packed blocks, and a class id takes one byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stridesieve.llm.batches import map_slices, share, slice_batches, to_list

CORE_WORDS = 1024
MAX_SWEEPS = 8
SHARD_WORDS = 1024


def compress(data: bytes) -> bytes:
    return len(data).to_bytes(8) + pa.compress(data, "zstd", asbytes=True)


def decompress(block: bytes) -> bytes:
    return pa.decompress(block[8:], int.from_bytes(block[:8]), "zstd", asbytes=True)


def pack(*columns: np.ndarray) -> bytes:
    """Serialise equal-length integer columns into a block, byte-shuffled for better compression."""
    byte_planes = (
        np.concatenate(columns, dtype="<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    )
    return compress(byte_planes)


def unpack(block: bytes, n_columns: int) -> np.ndarray:
    byte_planes = np.frombuffer(decompress(block), np.uint8).reshape(8, -1)
    values = np.zeros(byte_planes.shape[::-1], np.uint8)
    for i in np.flatnonzero(byte_planes.max(axis=1, initial=0)):
        values[:, i] = byte_planes[i]
    return values.view("<i8").reshape(n_columns, -1)


def cluster_words(
    bigrams: DataFrame, update_groups: np.ndarray, n_classes: int, rounds: int = 3
) -> np.ndarray:
    """Cluster the vocabulary and return the class id of each word.

    Args:
        bigrams: Each ``block`` packs first word ids, second word ids and counts. Counts of
            duplicate pairs are summed.
        update_groups: For each word, the group it is reassigned with, 0 or 1.
        n_classes: Number of classes, including the end-of-text class. At least 2.
        rounds: At least 1. The first round assigns all non-core words. Later rounds alternate
            between the update groups, as moving all words at once could cancel out their gains.
    """
    if n_classes < 2 or rounds < 1:
        raise ValueError("clustering needs two classes and one round")
    n_words = len(update_groups)
    n_core = min(n_words, CORE_WORDS)
    core_matrix = _to_count_matrix(
        bigrams, lambda words: np.minimum(words, n_core), n_core + 1
    )
    # Non-core words start in an extra placeholder class.
    classes = np.full(n_words, n_classes, np.min_scalar_type(n_classes))
    classes[:n_core] = exchange_sequentially(core_matrix, n_classes)

    for round_idx in range(rounds if n_words > n_core else 0):
        is_movable = (
            update_groups == round_idx % 2 if round_idx else classes == n_classes
        )
        is_movable[0] = False
        classes = _exchange_in_parallel(bigrams, classes, is_movable, n_classes)
    # Words that never occur are still in the placeholder class, so clamp them to a valid one.
    return np.minimum(classes, n_classes - 1)


def exchange_sequentially(bigrams: np.ndarray, n_classes: int) -> np.ndarray:
    """Cluster the words of a bigram matrix. Its last row and column aggregate all other words."""
    movable = range(1, len(bigrams) - 1)
    classes = np.array(
        [0, *(1 + (word - 1) % (n_classes - 1) for word in movable), n_classes]
    )
    membership = np.eye(n_classes + 1)[classes]
    matrix = membership.T @ bigrams @ membership
    for _ in range(MAX_SWEEPS):
        previous_classes = classes.copy()
        for word in movable:
            current_class = classes[word]
            self_count = bigrams[word, word]
            following = np.bincount(classes, bigrams[word], n_classes + 1)
            preceding = np.bincount(classes, bigrams[:, word], n_classes + 1)
            following[current_class] -= self_count
            preceding[current_class] -= self_count
            _add_to_class(matrix, current_class, -following, -preceding, -self_count)
            classes[word] = find_best_class(matrix, following, preceding, self_count)
            _add_to_class(matrix, classes[word], following, preceding, self_count)
        if np.array_equal(previous_classes, classes):
            break
    return classes[:-1]


def find_best_class(
    matrix: np.ndarray, following: np.ndarray, preceding: np.ndarray, self_count: float
) -> int:
    """Return the class with the highest log-likelihood gain for a word.

    ``matrix`` holds the class bigram counts excluding the word. ``following`` and ``preceding``
    count its neighbours by class, and ``self_count`` is how often it follows itself. The first and
    last classes are reserved and never returned.
    """
    diagonal = matrix.diagonal()
    class_totals = matrix.sum(axis=1) + preceding
    diagonal_score = _x_log_x(diagonal)

    def compute_off_diagonal_gain(cells: np.ndarray, delta: np.ndarray) -> np.ndarray:
        nonzero_idx = delta.nonzero()[0]
        cells = cells[nonzero_idx]
        total_gain = (_x_log_x(cells + delta[nonzero_idx, None]) - _x_log_x(cells)).sum(
            axis=0
        )
        return total_gain - (_x_log_x(diagonal + delta) - diagonal_score)

    gains = (
        compute_off_diagonal_gain(matrix.T, following)
        + compute_off_diagonal_gain(matrix, preceding)
        + (_x_log_x(diagonal + following + preceding + self_count) - diagonal_score)
        - 2
        * (
            _x_log_x(class_totals + following.sum() + self_count)
            - _x_log_x(class_totals)
        )
    )
    return 1 + int(gains[1:-1].argmax())


def _exchange_in_parallel(
    bigrams: DataFrame, classes: np.ndarray, is_movable: np.ndarray, n_classes: int
) -> np.ndarray:
    """Reassign each movable word to its best class, holding all other assignments fixed."""
    width = n_classes + 1
    n_slots = 2 * width + 1
    n_shards = -(-len(classes) // SHARD_WORDS)
    shard_cells = SHARD_WORDS * n_slots
    matrix = _to_count_matrix(
        bigrams, lambda words: classes[words].astype(np.int64), width
    )

    def count_neighbours(batch: pa.RecordBatch) -> dict:
        first, second, bigram_counts = _unpack_bigrams(batch)
        following = np.where(
            first == second, 2 * width, classes[second].astype(np.int64)
        )
        preceding = width + classes[first].astype(np.int64)
        cells, counts = [], []
        for words, slots, mask in (
            (first, following, is_movable[first]),
            (second, preceding, is_movable[second] & (first != second)),
        ):
            local_idx, shard = np.divmod(words[mask], n_shards)
            cells.append(shard * shard_cells + local_idx * n_slots + slots[mask])
            counts.append(bigram_counts[mask])
        cells, counts = _sum_by_key(np.concatenate(cells), np.concatenate(counts))
        offsets = np.searchsorted(cells, np.arange(n_shards + 1) * shard_cells)
        shards = np.flatnonzero(np.diff(offsets))
        slices = map(slice, offsets[shards], offsets[shards + 1])
        blocks = [
            pack(np.diff(cells[s] % shard_cells, prepend=0), counts[s]) for s in slices
        ]
        return {"shard": shards, "block": blocks}

    classes_bc = share(bigrams.sparkSession, classes)

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*map(to_list, batch.columns)))
        for shard, blocks in groupby(rows, lambda row: row[0]):
            contexts = np.zeros(shard_cells)
            for _, block in blocks:
                deltas, counts = unpack(block, 2)
                contexts[deltas.cumsum()] += counts
            contexts = contexts.reshape(-1, n_slots)
            labels = classes_bc.value[shard::n_shards].copy()
            for local_idx in np.flatnonzero(contexts.any(axis=1)):
                context = contexts[local_idx]
                matrix_without_word = matrix.copy()
                neighbours = context[:width], context[width:-1], context[-1]
                _add_to_class(
                    matrix_without_word, labels[local_idx], *(-x for x in neighbours)
                )
                labels[local_idx] = find_best_class(matrix_without_word, *neighbours)
            yield pa.record_batch({"shard": [shard], "classes": [labels.tobytes()]})

    counts_df = map_slices(
        bigrams, count_neighbours, "shard long, block binary", sized_by="block"
    )
    counts_df = counts_df.repartition("shard").sortWithinPartitions("shard")
    new_classes = classes.copy()
    for shard, labels in counts_df.mapInArrow(
        assign_classes, "shard long, classes binary"
    ).collect():
        new_classes[shard::n_shards] = np.frombuffer(labels, classes.dtype)
    return new_classes


def _to_count_matrix(
    bigrams: DataFrame, group_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum bigram counts into a matrix indexed by each word's group id, which is below ``size``."""
    group_bc = share(bigrams.sparkSession, group_fn)
    schema = "row long, block binary"

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size), np.int64)
        for batch in slice_batches(batches, "block"):
            first, second, counts = _unpack_bigrams(batch)
            np.add.at(
                sums.ravel(),
                group_bc.value(first) * size + group_bc.value(second),
                counts,
            )
        if len(rows := np.flatnonzero(sums.any(axis=1))):
            yield pa.record_batch(
                {"row": rows, "block": [pack(sums[row]) for row in rows]}
            )

    def merge(partial_sums: pa.Table) -> pa.Table:
        total = sum(unpack(block, 1)[0] for block in to_list(partial_sums["block"]))
        return pa.table({"row": partial_sums["row"][:1], "block": [pack(total)]})

    totals = (
        bigrams.mapInArrow(count_partition, schema)
        .groupBy("row")
        .applyInArrow(merge, schema)
    )
    matrix = np.zeros((size, size))
    for row, block in totals.collect():
        matrix[row] = unpack(block, 1)[0]
    return matrix


def _unpack_bigrams(batch: pa.RecordBatch) -> np.ndarray:
    return np.hstack([unpack(block, 3) for block in to_list(batch["block"])])


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(counts[order], starts)


def _add_to_class(
    matrix: np.ndarray,
    target: int,
    following: np.ndarray,
    preceding: np.ndarray,
    self_count: float,
) -> None:
    matrix[target] += following
    matrix[:, target] += preceding
    matrix[target, target] += self_count


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
