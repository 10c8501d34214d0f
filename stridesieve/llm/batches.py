"""Helpers for running NumPy and Arrow kernels on text in Spark tasks, in slices of about 1 MB."""

from __future__ import annotations

import gc
import pickle
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
_WORD_BATCH_SIZE = 1 << 15

Kernel = Callable[[pa.RecordBatch], Mapping[str, object]]

# Serialize this package's code with each task, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


class _CloudpickleWrapper:
    """Unpickles to the wrapped value. Broadcasts use plain pickle, which doesn't serialize code."""

    def __init__(self, value: object):
        self._payload = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._payload,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once for all its tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_slices(
    df: DataFrame,
    kernel: Kernel,
    output_ddl: str,
    passthrough_cols: Sequence[str] = (),
    sized_by: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to batch slices whose ``sized_by`` column totals about ``limit`` in size.

    The kernel returns the columns declared in ``output_ddl``, keyed by name. If it returns one row
    per input row, ``passthrough_cols`` can be copied from the input. Rows are never split, so memory
    usage scales with the larger of the limit and the longest text.
    """
    kernel_schema = StructType.fromDDL(output_ddl)
    schema = StructType(
        [*(df.schema[name] for name in passthrough_cols), *kernel_schema]
    ).toNullable()
    batch_schema = to_arrow_schema(schema)
    broadcast_kernel = share(df.sparkSession, kernel)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, sized_by, limit):
            result = {name: batch[name] for name in passthrough_cols} | dict(
                broadcast_kernel.value(batch)
            )
            yield pa.RecordBatch.from_pydict(result, schema=batch_schema)

    return df.mapInArrow(apply_kernel, schema)


def slice_batches(
    batches: Iterator[pa.RecordBatch], sized_by: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches by the byte size of a string column or the element count of a list column."""
    # Workers are reused, and models from earlier jobs stay in memory until garbage collected.
    gc.collect()
    for batch in batches:
        column = batch[sized_by]
        length_fn = (
            pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        )
        for start, stop in chunk_ranges(
            length_fn(column).fill_null(0).to_numpy(), limit
        ):
            yield batch.slice(start, stop - start)
        pa.default_memory_pool().release_unused()


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges that total at most ``limit`` or hold one oversized item."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, stop
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each position covered by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, and their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType
) -> pa.Array:
    """Build a large string or large binary array. Inverse of :func:`strings_to_buffers`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def to_list(strings: pa.Array) -> list:
    """Convert an array to a Python list, about ten times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace. Return dictionary-encoded words and per-text offsets."""
    data, offsets = strings_to_buffers(texts)
    in_word = (data != 32) & (data - np.uint8(9) > 4)
    starts, ends = find_runs(in_word, offsets)
    words = buffers_to_strings(
        data[in_word], sizes_to_offsets(ends - starts), pa.large_string()
    )
    return words.dictionary_encode(), np.searchsorted(starts, offsets)


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of runs of true values, splitting runs at ``offsets``."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[1:] & mask[:-1]
    continues[offsets] = False
    return (
        np.flatnonzero(mask & ~continues[:-1]),
        np.flatnonzero(mask & ~continues[1:]) + 1,
    )


def map_characters(
    texts: Sequence[str], encode_char: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Map each character with ``encode_char``. Return the flattened codes and per-text offsets."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    counts = np.bincount(code_points)
    unique_code_points = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), np.uint32)
    lookup[unique_code_points] = [
        encode_char(chr(code_point)) for code_point in unique_code_points
    ]
    return lookup[code_points], sizes_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordCache:
    """Cache of per-word results, backed by two Arrow arrays totalling at most ``max_bytes``.

    Frequent words tend to appear early, so a full cache evicts its newest entries.
    """

    def __init__(self, result_type: pa.DataType, max_bytes: int = 16 << 20):
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = pa.array([], result_type)

    def look_up(
        self, words: pa.Array, compute: Callable[[list[str]], Sequence]
    ) -> pa.Array:
        """Return results for ``words``, which must be distinct. ``compute`` gets batched misses."""
        words = words.cast(pa.string())
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        result_chunks = [self._results]
        for start in range(0, len(misses), _WORD_BATCH_SIZE):
            computed = compute(to_list(misses.slice(start, _WORD_BATCH_SIZE)))
            result_chunks.append(pa.array(computed, self._results.type))
        self._words = pa.concat_arrays([self._words, misses])
        self._results = pa.concat_arrays(result_chunks)
        results = self._results.take(cache_indices)
        while (
            len(self._words)
            and self._words.nbytes + self._results.nbytes > self._max_bytes
        ):
            new_size = len(self._words) * 7 // 8
            self._words, self._results = (
                self._words[:new_size],
                self._results[:new_size],
            )
        return results
