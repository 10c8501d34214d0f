"""Read and write token ids as flat binary files with Elias-Fano encoded document boundaries.

A dataset directory contains shards in ascending ``doc_id`` order, and a manifest:

- ``shards/NAME.bin``: the documents' concatenated token ids, little-endian, 16 or 32 bits each.
- ``shards/NAME.idx``: a header, the documents' token offsets, and the document ids.
- ``manifest``: a Parquet table with one row per shard.

Every task attempt writes to unique file names, and Spark commits only the manifest rows of
successful attempts, so orphaned files from a lost executor are never read. Tasks access the
directory through ``pyarrow.fs``, on a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from stridesieve.llm.batches import (
    SLICE_BYTES,
    arrow_schema,
    to_list_array,
    sizes_to_offsets,
    buffers_to_strings,
    chunk_ranges,
    share,
    slice_batches,
)
from stridesieve.llm.corpus import doc_id, get_shuffle_partitions, text_or_empty
from stridesieve.llm.elias_fano import EliasFano
from stridesieve.llm.tokenizing import BatchTokenizer
from stridesieve.sources import folders

MAX_SHARD_DOCUMENTS = 1 << 20

_MAGIC = b"TOKENEF1"
# Magic bytes, bytes per token id, and the base id that document ids are stored relative to.
_HEADER = "<8sQq"
_MANIFEST = "part int, sequence int, name string, n_documents long, n_tokens long"


class Shard:
    """Random-access shard reader. Takes the path without its extension; needs no Spark session."""

    def __init__(self, path: str):
        self._files, self._path = _resolve_filesystem(path)
        with self._files.open_input_stream(f"{self._path}.idx") as stream:
            index = stream.read()
        magic, self._id_bytes, self._first_id = struct.unpack_from(_HEADER, index)
        if magic != _MAGIC:
            raise ValueError(f"{path}.idx is not a token index")
        self._boundaries, end = EliasFano.from_bytes(index, struct.calcsize(_HEADER))
        self._id_steps, _ = EliasFano.from_bytes(index, end)

    def __len__(self) -> int:
        return self._boundaries.size - 1

    def __getitem__(self, position: int) -> np.ndarray:
        """Return the token ids of the document at this position in the shard."""
        return self.tokens(*self.offsets(np.array([position, position + 1])))

    def offsets(self, positions: np.ndarray) -> np.ndarray:
        """Return the starting token offsets of the documents at these positions in the shard."""
        return self._boundaries.select(positions).astype(np.int64)

    def doc_ids(self) -> pa.Array:
        relative_ids = self._id_steps.select(np.arange(self._id_steps.size)).view(
            np.int64
        )
        null_ids = pa.nulls(len(self) - len(relative_ids), pa.int64())
        return pa.concat_arrays([pa.array(relative_ids + self._first_id), null_ids])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        with self._files.open_input_file(f"{self._path}.bin") as file:
            data = file.read_at((stop - start) * self._id_bytes, start * self._id_bytes)
        return np.frombuffer(data, f"<u{self._id_bytes}", stop - start)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    eos_token_id: int,
    shard_tokens: int = 1 << 28,
) -> None:
    """Tokenize each text, append ``eos_token_id``, and write a new dataset sorted by ``doc_id``.

    A null or empty text produces only the EOS token. Null ids sort last. Rows with a duplicate id
    are all written, ordered by text hash. No document spans two shards.

    Args:
        shard_tokens: A task rolls over to a new shard once the current one has this many tokens.
    """
    spark = documents.sparkSession
    if folders.exists(spark, f"{path}/manifest"):
        raise FileExistsError(path)
    folders.make_folder(spark, f"{path}/shards")
    shard_folder = folders.qualify_path(spark, f"{path}/shards")
    encoder = BatchTokenizer(tokenizer)
    token_dtype = (
        "<u2" if max(encoder.vocabulary_size - 1, eos_token_id) < 1 << 16 else "<u4"
    )
    shared_encoder = share(spark, encoder)
    manifest_schema = arrow_schema(_MANIFEST)

    def encode_batch(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        ids, offsets = shared_encoder.value.encode(batch["text"])
        ids_with_eos = np.insert(ids.astype(token_dtype), offsets[1:], eos_token_id)
        return batch["doc_id"], ids_with_eos, np.diff(offsets) + 1

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoded = map(encode_batch, slice_batches(batches))
        for sequence, first_slice in enumerate(encoded):
            name = f"{partition_id:06d}-{sequence:04d}-{uuid.uuid4().hex}"
            counts = _write_shard(
                f"{shard_folder}/{name}", chain([first_slice], encoded), shard_tokens
            )
            row = {"part": partition_id, "sequence": sequence, "name": name, **counts}
            yield pa.RecordBatch.from_pylist([row], schema=manifest_schema)

    # The input split is in the sort key only so that a heavily duplicated row can span partitions.
    df = documents.select(
        doc_id(), text_or_empty(), spark_partition_id().alias("split")
    )
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text"), col("split")]
    sorted_df = (
        df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys).drop("split")
    )
    sorted_df.mapInArrow(write_partition, _MANIFEST).write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard with its ``name``, counts and global token offset ``start``."""
    shards = spark.read.schema(_MANIFEST).parquet(f"{path}/manifest")
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("part", "sequence"))
    return shards.withColumn("start", cumulative_tokens - col("n_tokens"))


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read one row per document: ``doc_id``, global token offset ``start``, ``n_tokens``, ``ids``.

    Args:
        packed: Return the ids as one binary value of little-endian 32-bit integers, not an array.
    """
    shard_folder = folders.qualify_path(spark, f"{path}/shards")
    schema_ddl = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    output_schema = arrow_schema(schema_ddl)

    def read_shard(name: str, start: int) -> Iterator[pa.RecordBatch]:
        shard = Shard(f"{shard_folder}/{name}")
        doc_ids = shard.doc_ids()
        offsets = shard.offsets(np.arange(len(shard) + 1))
        for first, stop in chunk_ranges(np.diff(offsets), SLICE_BYTES // 4):
            ids = shard.tokens(offsets[first], offsets[stop]).astype("<i4")
            chunk_offsets = offsets[first : stop + 1] - offsets[first]
            ids = (
                buffers_to_strings(ids, 4 * chunk_offsets, pa.large_binary())
                if packed
                else to_list_array(ids, chunk_offsets)
            )
            arrays = [
                doc_ids[first:stop],
                start + offsets[first:stop],
                np.diff(chunk_offsets),
                ids,
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=output_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from read_shard(**shard)

    shards = read_manifest(spark, path).select("name", "start")
    n_partitions = max(1, min(shards.count(), get_shuffle_partitions(shards)))
    return shards.repartition(n_partitions).mapInArrow(read_partition, schema_ddl)


def _write_shard(
    path: str, encoded: Iterator[tuple], shard_tokens: int
) -> dict[str, int]:
    """Write slices from ``encoded`` until the shard is full or the iterator is exhausted."""
    filesystem, path = _resolve_filesystem(path)
    doc_ids = []
    lengths = []
    n_documents = 0
    n_tokens = 0
    with filesystem.open_output_stream(f"{path}.bin") as stream:
        for slice_doc_ids, tokens, slice_lengths in encoded:
            stream.write(tokens.tobytes())
            doc_ids.append(slice_doc_ids.drop_null().to_numpy().copy())
            lengths.append(slice_lengths)
            n_documents, n_tokens = n_documents + len(slice_lengths), n_tokens + len(
                tokens
            )
            if n_tokens >= shard_tokens or n_documents >= MAX_SHARD_DOCUMENTS:
                break

    non_null_ids = np.concatenate(doc_ids)
    first_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    with filesystem.open_output_stream(f"{path}.idx") as stream:
        stream.write(struct.pack(_HEADER, _MAGIC, tokens.itemsize, first_id))
        stream.write(
            EliasFano.encode(sizes_to_offsets(np.concatenate(lengths))).to_bytes()
        )
        stream.write(
            EliasFano.encode((non_null_ids - first_id).view(np.uint64)).to_bytes()
        )
    return {"n_documents": n_documents, "n_tokens": n_tokens}


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow filesystem and the path within it."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
