"""Byte-level BPE encoding and decoding with the tokenizers library over Arrow batches.

The library merges characters rather than bytes, so each byte is mapped to a printable character.
Decoding reverses that mapping and concatenates the bytes before decoding UTF-8, because a single
character can span several tokens. No operation in this module triggers a shuffle.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from stridesieve.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    sizes_to_offsets,
    strings_to_buffers,
    buffers_to_strings,
    map_slices,
    to_list,
)
from stridesieve.llm.corpus import text_or_empty
from stridesieve.llm.tokenizing import BatchTokenizer

# The pre-tokenization regex that the byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def byte_characters() -> list[str]:
    """Map visible bytes to themselves and all other bytes to successive code points from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_codes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in visible else next(fallback_codes)) for byte in range(256)
    ]


class ByteBpe:
    """A byte-level BPE tokenizer with lookup tables for character offsets and decoding."""

    def __init__(self, tokenizer: Tokenizer):
        self._encoder = BatchTokenizer(tokenizer)
        to_byte = {
            ord(character): byte for byte, character in enumerate(byte_characters())
        }
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        by_id = {
            id_: text.translate(to_byte).encode("latin-1")
            for text, id_ in vocabulary.items()
        }
        for id_, added_token in tokenizer.get_added_tokens_decoder().items():
            by_id[id_] = added_token.content.encode()
        tokens = [by_id.get(id_, b"") for id_ in range(max(by_id) + 1)]
        self._bytes = pa.array(tokens, pa.large_binary())
        self._characters_begun = np.array(
            [len(token.translate(None, _CONTINUATION_BYTES)) for token in tokens],
            np.int32,
        )
        self._starts_midway = np.array(
            [b"\x80" <= token[:1] < b"\xc0" for token in tokens]
        )

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Load a tokenizers ``.json`` file, or a file with one base64 token and rank per line."""
        if path.endswith(".json"):
            return cls(Tokenizer.from_file(path))
        with open(path, "rb") as lines:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        return cls(tokenizer_from_ranks(ranks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all texts and the offsets that delimit each text."""
        return self._encoder.encode(texts)

    def offsets(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end offsets in code points.

        A character split across several tokens is included in the span of each one.
        """
        char_pos = sizes_to_offsets(self._characters_begun[ids])
        text_start = np.repeat(char_pos[bounds[:-1]], np.diff(bounds))
        starts = char_pos[:-1] - text_start - self._starts_midway[ids]
        ends = char_pos[1:] - text_start
        return starts.astype(np.int32), ends.astype(np.int32)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode each ID sequence to bytes. An out-of-vocabulary ID raises ``IndexError``."""
        data, token_bounds = strings_to_buffers(self._bytes.take(ids))
        return buffers_to_strings(data, token_bounds[bounds], pa.large_binary())


def tokenizer_from_ranks(ranks: Mapping[bytes, int]) -> Tokenizer:
    """Build a BPE tokenizer that always applies the merge producing the lowest-ranked token.

    Merges within a token are applied in the same order wherever it occurs. Each token is therefore
    formed by only one pair, which can be recovered by running BPE on the token's own bytes.
    """
    characters = byte_characters()
    token_strings = {
        token: token.decode("latin-1").translate(characters) for token in ranks
    }
    pairs = (_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get))
    merges = [
        (token_strings[pair[0]], token_strings[pair[1]])
        for pair in pairs
        if len(pair) == 2
    ]
    vocabulary = {token_strings[token]: rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


def encode_texts(
    documents: DataFrame,
    bpe: ByteBpe,
    keep_cols: Sequence[str] = ("doc_id",),
    offsets: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each document, returning ``keep_cols``, ``n_tokens`` and ``ids`` per input row.

    Null and empty texts produce no tokens. Duplicate rows are encoded separately.

    Args:
        offsets: Add ``starts`` and ``ends``, the span of each token in code points.
        round_trip: Add ``decoded``, the IDs decoded back to bytes, for verifying the encoding.
    """

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids, bounds = bpe.encode(batch["text"])
        result = {"n_tokens": np.diff(bounds), "ids": to_list_array(ids, bounds)}
        if offsets:
            starts, ends = bpe.offsets(ids, bounds)
            result |= {
                "starts": to_list_array(starts, bounds),
                "ends": to_list_array(ends, bounds),
            }
        if round_trip:
            result["decoded"] = bpe.decode(ids, bounds)
        return result

    fields = ["n_tokens long", "ids array<int>"]
    if offsets:
        fields += ["starts array<int>", "ends array<int>"]
    if round_trip:
        fields += ["decoded binary"]
    texts = documents.select(
        *(name for name in keep_cols if name != "text"), text_or_empty()
    )
    return map_slices(texts, encode_batch, ", ".join(fields), keep_cols)


def decode_ids(
    df: DataFrame, bpe: ByteBpe, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode the ``ids`` column into ``text``, treating null arrays as empty and skipping null IDs.

    A token window can start or end in the middle of a character. Those partial bytes are returned
    as ``head`` and ``tail``, so concatenating one window's tail with the next window's head
    restores the character. Invalid UTF-8 elsewhere is replaced with U+FFFD.
    """

    def decode_batch(batch: pa.RecordBatch) -> dict:
        id_lists = batch["ids"]
        data = bpe.decode(
            id_lists.flatten().to_numpy(),
            sizes_to_offsets(id_lists.value_lengths().to_numpy()),
        )
        return dict(
            zip(("head", "text", "tail"), zip(*map(_split_partial_utf8, to_list(data))))
        )

    ids = array_compact(coalesce(col("ids"), array())).cast("array<int>").alias("ids")
    schema = "head binary, text string, tail binary"
    return map_slices(
        df.select(*keep_cols, ids),
        decode_batch,
        schema,
        keep_cols,
        "ids",
        SLICE_BYTES // 4,
    )


def _last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Return the pair that merges into ``token``, or a different number of parts if none does."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, np.inf) for left, right in zip(parts, parts[1:])
        ]
        min_rank = min(pair_ranks)
        if min_rank == np.inf:
            break
        i = pair_ranks.index(min_rank)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def _split_partial_utf8(data: bytes) -> tuple[bytes, str, bytes]:
    head_len = len(data[:3]) - len(data[:3].lstrip(_CONTINUATION_BYTES))
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    return data[:head_len], decoder.decode(data[head_len:]), decoder.getstate()[0]
