import base64
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from stridesieve.llm.batches import WordCache
from stridesieve.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_ids, encode_texts
from stridesieve.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from stridesieve.llm.tokenizing import BatchTokenizer, resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents

WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x85\xa0 　"
FRAGMENTS = [*WHITESPACE_CHARS, *".,!#'1éß漢😀́Σİ", "  ", "'s", "the", "aaa", "A"]
texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=8
)
many_examples = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.from_file(resolve_tokenizer_path(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def ranked():
    with open(resolve_tokenizer_path(BYTE_VOCABULARY), "rb") as vocab_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_file)
        }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def by_words():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_VOCABULARY))
    return tokenizer, BatchTokenizer(tokenizer)


def encode(encoder, batch):
    ids, offsets = encoder.encode(pa.array(batch, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@many_examples
@given(texts)
def test_token_ids_match_tiktoken(bpe, ranked, batch):
    assert encode(bpe, batch) == [ranked.encode_ordinary(text) for text in batch]


def test_merges_match_tiktoken_for_every_token_inside_longer_word(bpe, ranked):
    doubled_tokens = [
        token.decode(errors="ignore").strip() * 2
        for token in ranked.token_byte_values()
    ]
    assert encode(bpe, doubled_tokens) == list(
        map(ranked.encode_ordinary, doubled_tokens)
    )


@many_examples
@given(texts)
def test_word_splitting_preserves_token_ids(by_words, batch):
    tokenizer, encoder = by_words
    batch = [*batch, "an <|endoftext|>. Inside"]
    assert encoder.cuts_words
    assert encode(encoder, batch) == [tokenizer.encode(text).ids for text in batch]


def test_skips_word_splitting_for_incompatible_tokenizer():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert encode(BatchTokenizer(tokenizer), ["one, two"]) == [
        tokenizer.encode("one, two").ids
    ]


def test_offsets_match_hugging_face_including_split_characters():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.post_processor = None
    batch = ["a 漢字😀 né", "", "😀 end"]
    codec = ByteBpe(tokenizer)
    spans = zip(*codec.offsets(*codec.encode(pa.array(batch))))
    assert list(spans) == [
        span for text in batch for span in tokenizer.encode(text).offsets
    ]


def test_edge_case_rows_round_trip(spark, bpe, ranked):
    encoded_df = encode_texts(documents(spark, EDGE_CASE_ROWS), bpe, round_trip=True)
    rows = encoded_df.collect()
    expected = Counter((row[0], row[1] or "") for row in EDGE_CASE_ROWS)
    assert Counter((row.doc_id, row.decoded.decode()) for row in rows) == expected
    for row in rows:
        assert row.ids == ranked.encode_ordinary(row.decoded.decode())
        assert row.n_tokens == len(row.starts) and [0, *row.ends][-1] == len(
            row.decoded.decode()
        )
    assert (
        Counter(decode_ids(encoded_df, bpe).select("doc_id", "text").collect())
        == expected
    )


def test_character_split_across_windows_can_be_reassembled(spark, bpe):
    (ids,) = encode(bpe, ["a🜁b"])
    windows = pa.table({"doc_id": [1, 2, 3], "ids": [ids[:2], [*ids[2:], None], None]})
    first, second, null_row = sorted(
        decode_ids(spark.createDataFrame(windows), bpe).collect()
    )
    assert (first.text, second.text, null_row.text) == ("a", "b", "")
    assert (first.tail + second.head).decode() == "🜁"


def test_encoding_empty_input_returns_no_rows(spark, bpe):
    assert encode_texts(documents(spark, []), bpe).count() == 0


def test_full_cache_retains_oldest_entries():
    cache = WordCache(pa.string(), max_bytes=45)
    cache_misses = []

    def to_upper(keys):
        cache_misses.extend(keys)
        return [key.upper() for key in keys]

    assert cache.look_up(pa.array(list("abcde")), to_upper).to_pylist() == list("ABCDE")
    assert cache.look_up(pa.array(list("ea")), to_upper).to_pylist() == list("EA")
    assert cache_misses == list("abcdee")
