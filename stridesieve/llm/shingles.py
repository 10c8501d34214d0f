"""Word shingles as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from stridesieve.llm.batches import sizes_to_offsets, mix64, split_words, to_list

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    Words are split on ASCII whitespace and compared exactly. A text with fewer than ``width``
    words, including an empty one, yields a single shingle of all its words.
    """
    words, word_offsets = split_words(texts)
    vocabulary = to_list(words.dictionary.cast(pa.large_binary()))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    counts = np.diff(word_offsets)
    starts = sizes_to_offsets(np.maximum(counts, width))
    padded = np.zeros(starts[-1], np.uint64)
    positions = np.arange(word_offsets[-1]) + np.repeat(
        starts[:-1] - word_offsets[:-1], counts
    )
    padded[positions] = hashes[words.indices.to_numpy()]

    windows = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        windows = windows * _MULTIPLIER + padded[offset : offset + len(windows)]
    windows = mix64(windows)
    return [
        _distinct(windows[start : stop - width + 1])
        for start, stop in zip(starts, starts[1:])
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]
