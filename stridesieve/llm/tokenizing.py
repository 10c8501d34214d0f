"""Tokenize Arrow arrays with the tokenizers library, encoding each distinct word only once."""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stridesieve.llm.batches import (
    WordCache,
    strings_to_buffers,
    buffers_to_strings,
    to_list,
)

# Covers each kind of split point, next to characters that a tokenizer might merge across it.
_PROBE_TEXT = "It's one, two.\n\nThree!  Four\t5 66?\n Élan: «ünï» ... a.b;c \u00a0x \u2003 漢字. end "

_PIECE_BATCH_SIZE = 512

_LETTER, _CLOSER, _MAY_BE_SPACE = 1, 2, 4
_BYTE_KINDS = np.zeros(256, np.uint8)
_BYTE_KINDS[[byte for byte in range(128) if chr(byte).isalpha()]] = _LETTER
_BYTE_KINDS[list(b".,;:!?#$%&*")] = _CLOSER
# Control codes, the space, and the UTF-8 lead bytes of all other Unicode whitespace.
_BYTE_KINDS[[*range(33), 0xC2, 0xE1, 0xE2, 0xE3]] = _MAY_BE_SPACE


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "pass the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


class BatchTokenizer:
    """Produces the same ids as ``tokenizer.encode(text, add_special_tokens=False)``, much faster.

    Texts are pre-tokenized where word-splitting tokenizers always end a token: before a space that
    precedes a word, and between a letter and punctuation. Only pieces missing from the worker's
    cache are passed to the library. If a probe text shows that splitting changes the tokenizer's
    output, whole texts are encoded instead.
    """

    def __init__(self, tokenizer: Tokenizer):
        if tokenizer.truncation or tokenizer.padding:
            raise ValueError("the tokenizer must neither truncate nor pad")
        self._tokenizer = tokenizer
        self._memo = WordCache(pa.binary())
        self.vocabulary_size = tokenizer.get_vocab_size()
        pieces = to_list(_pretokenize(pa.array([_PROBE_TEXT]))[0])
        full_encoding, *piece_encodings = (
            tokenizer.encode(x, add_special_tokens=False)
            for x in [_PROBE_TEXT, *pieces]
        )
        self.cuts_words = full_encoding.ids == [
            token for encoding in piece_encodings for token in encoding.ids
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets delimiting each text."""
        pieces, text_offsets = (
            _pretokenize(texts)
            if self.cuts_words
            else (texts, np.arange(len(texts) + 1))
        )
        pieces = pieces.dictionary_encode()
        packed = self._memo.look_up(pieces.dictionary, self._packed_ids)
        data, piece_offsets = strings_to_buffers(
            packed.cast(pa.large_binary()).take(pieces.indices)
        )
        return data.view(np.int32), piece_offsets[text_offsets] // 4

    def _packed_ids(self, pieces: list[str]) -> list[bytes]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        packed = []
        # An Encoding is much larger than its ids, so use small batches to limit memory usage.
        for start in range(0, len(pieces), _PIECE_BATCH_SIZE):
            batch = pieces[start : start + _PIECE_BATCH_SIZE]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            packed += [array("i", encoding.ids).tobytes() for encoding in encodings]
        return packed


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = strings_to_buffers(texts)
    byte_kinds = np.frombuffer(
        data.tobytes().translate(_BYTE_KINDS.tobytes()), np.uint8
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (data[:-1] == 32) & (byte_kinds[1:] != _MAY_BE_SPACE)
    # Don't split before a text's trailing space: the byte after it belongs to the next text.
    is_split[offsets - 1] = False
    is_split[1:-1] |= (byte_kinds[:-1] == _LETTER) & (byte_kinds[1:] == _CLOSER)
    is_split[offsets] = True
    split_offsets = np.flatnonzero(is_split)
    return buffers_to_strings(data, split_offsets, pa.large_string()), np.searchsorted(
        split_offsets, offsets
    )
