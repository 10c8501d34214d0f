"""Look up many words per row in a table that is too large to broadcast.

Words are shuffled as compressed blocks, one per row and hash bucket, and cogrouped by bucket with
the lookup table. Exploding to one row per word would take several times the space and time.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, collect_list, inline, sort_array, struct

from stridesieve.llm.batches import arrow_schema, map_slices, chunk_ranges, to_list
from stridesieve.llm.exchange import compress, decompress, pack, unpack

_BATCH_BYTES = 4 << 20


def partition_words(
    words: pa.Array, n_buckets: int
) -> tuple[np.ndarray, list[bytes], list[np.ndarray]]:
    """Hash-partition words into compressed blocks.

    Returns the non-empty buckets in ascending order, along with each bucket's block and the input
    indices of its words. Words must not contain spaces.
    """
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = (
        np.fromiter(map(zlib.crc32, word_bytes), np.int64, len(word_bytes)) % n_buckets
    )
    order = np.argsort(hashes, kind="stable")
    buckets, starts = np.unique(hashes[order], return_index=True)
    indices = np.split(order, starts)[1:]
    return buckets, [compress(b" ".join(word_bytes[idx])) for idx in indices], indices


def with_lookup_results(
    df: DataFrame, lookup_df: DataFrame, n_buckets: int
) -> DataFrame:
    """Replace each row's :func:`partition_words` output with its lookup results in ``answers``.

    Decode ``answers`` with :func:`unpack_lookup_results`.

    Args:
        df: Rows with a unique ``row`` id and the arrays ``bucket`` and ``words``. It is read twice.
        lookup_df: One row per ``word``, with an integer ``value``. Missing words default to 0.
    """
    result_ddl = "row long, bucket long, values binary"
    result_schema = arrow_schema(result_ddl)

    def partition_entries(batch: pa.RecordBatch) -> dict:
        buckets, blocks, indices = partition_words(batch["word"], n_buckets)
        values = batch["value"].to_numpy()
        return {
            "bucket": buckets,
            "words": blocks,
            "values": [pack(values[idx]) for idx in indices],
        }

    def lookup_bucket(queries: pa.Table, entries: pa.Table) -> pa.Table:
        vocabulary = _unpack_words(entries["words"].to_pylist()).flatten()
        values = np.append(unpack_lookup_results(entries["values"].to_pylist()), 0)
        results = []
        for start, stop in chunk_ranges(
            pc.binary_length(queries["words"]).to_numpy(), _BATCH_BYTES
        ):
            words = _unpack_words(to_list(queries["words"][start:stop]))
            word_values = values[
                pc.index_in(words.flatten(), vocabulary).fill_null(-1).to_numpy()
            ]
            results += map(pack, np.split(word_values, words.offsets.to_numpy()[1:-1]))
        return pa.table(
            {"row": queries["row"], "bucket": queries["bucket"], "values": results},
            result_schema,
        )

    entry_ddl = "bucket long, words binary, values binary"
    entries = map_slices(
        lookup_df.select("word", "value"), partition_entries, entry_ddl, sized_by="word"
    )
    queries = df.select("row", inline(arrays_zip("bucket", "words")))
    buckets = queries.groupBy("bucket").cogroup(entries.groupBy("bucket"))
    ordered_values = sort_array(collect_list(struct("bucket", "values")))["values"]
    by_row = (
        buckets.applyInArrow(lookup_bucket, result_ddl)
        .groupBy("row")
        .agg(ordered_values.alias("answers"))
    )
    return df.drop("bucket", "words").join(by_row.hint("merge"), "row", "left")


def unpack_lookup_results(results: Sequence[bytes] | None) -> np.ndarray:
    """Return the lookup values of a row's words, in the order produced by :func:`partition_words`."""
    return np.concatenate(
        [np.zeros(0, np.int64), *(unpack(block, 1)[0] for block in results or ())]
    )


def _unpack_words(blocks: Sequence[bytes]) -> pa.ListArray:
    return pc.split_pattern(
        pa.array(list(map(decompress, blocks)), pa.large_binary()), " "
    )
