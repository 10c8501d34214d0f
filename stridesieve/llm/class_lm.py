"""Text scoring with a class-based n-gram language model (Brown et al., 1992).

A word's probability is P(class | preceding classes) * P(word | class). Words that occur at least
``MIN_CLUSTERED_COUNT`` times are clustered individually. Rare and unseen words have too little
context for that, so they are clustered by suffix.

The vocabulary and its class assignments form an unbounded table, so only its head (the most
frequent words) is broadcast. Tasks encode texts as integers and look up the remaining words in the
table, once for training and once for scoring. Every text ends with an end-of-sequence (EOS) token.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
)

from stridesieve.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    strings_to_buffers,
    map_slices,
    mix64,
    split_words,
)
from stridesieve.llm.corpus import doc_id, get_shuffle_partitions, text_or_empty
from stridesieve.llm.exchange import cluster_words, pack, unpack
from stridesieve.llm.ranking import top_k_by_weight
from stridesieve.llm.word_lookup import (
    partition_words,
    unpack_lookup_results,
    with_lookup_results,
)
from stridesieve.sources.scratch import materialize

SMOOTHING_PSEUDOCOUNT = 0.1
N_SUFFIX_BUCKETS = 1024
SUFFIX_BYTES = 3
MIN_CLUSTERED_COUNT = 10
MAX_HEAD_WORD_BYTES = 64
MAX_CLASS_GRAMS = 1 << 22

_EOS_ID = 0
# Larger than the default: words repeat more within a larger slice, which saves head lookups.
_SLICE_BYTES = 4 << 20
_ONE_ROW = 0
_BLOCK_BIGRAMS = 1 << 10
_TAIL_GROUPS = 512


@dataclass(frozen=True)
class TokenBatch:
    """Dictionary-encoded tokens for a batch of texts. Index ``len(words)`` represents EOS."""

    words: pa.Array
    indices: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenBatch:
        """Lowercase ASCII letters, split on ASCII whitespace and append EOS to each text."""
        words, bounds = split_words(pc.ascii_lower(texts))
        indices = np.insert(words.indices.to_numpy(), bounds[1:], len(words.dictionary))
        return cls(
            words.dictionary, indices.astype(np.intp), bounds + np.arange(len(bounds))
        )


@dataclass(frozen=True)
class HeadVocabulary:
    """The most frequent words and the clustering units: EOS, single words and suffix buckets."""

    words: pa.Array
    word_counts: np.ndarray
    word_units: np.ndarray
    ending_units: np.ndarray
    unit_tokens: np.ndarray
    unit_types: np.ndarray

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit ID and count, with EOS appended. Non-head words have count 0."""
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        matched = np.flatnonzero(indices >= 0)
        units = self.ending_units[hash_suffixes(words)]
        counts = np.zeros(len(words), np.int64)
        units[matched] = self.word_units[indices[matched]]
        counts[matched] = self.word_counts[indices[matched]]
        return np.append(units, _EOS_ID), np.append(counts, self.unit_tokens[_EOS_ID])


@dataclass(frozen=True)
class ClassModel:
    """A class-based language model fitted by :func:`train_class_model`.

    Attributes:
        vocabulary: Every training ``word`` with its count ``n``. Tail words (individually
            clustered words outside the head) also have a ``class``.
        classes: The class assigned to each head unit.
        transitions: The probability of each class (last axis) given the preceding classes.
        tail_tokens: The total number of tail word occurrences per class.
        tail_types: The number of distinct tail words per class.
    """

    vocabulary: DataFrame
    head: HeadVocabulary
    classes: np.ndarray
    transitions: np.ndarray
    tail_tokens: np.ndarray
    tail_types: np.ndarray

    @property
    def train_tokens(self) -> int:
        return int(self.head.unit_tokens.sum() + self.tail_tokens.sum())

    @property
    def class_masses(self) -> np.ndarray:
        """The total smoothed word count per class, including one unseen word per suffix bucket."""
        head_masses = (
            self.head.unit_tokens + SMOOTHING_PSEUDOCOUNT * self.head.unit_types
        )
        tail_masses = self.tail_tokens + SMOOTHING_PSEUDOCOUNT * self.tail_types
        return np.bincount(self.classes, head_masses, len(tail_masses)) + tail_masses

    @property
    def unigram_mass(self) -> float:
        """The total smoothed word count of the whole vocabulary, including one unseen word."""
        n_types = self.head.unit_types.sum() + self.tail_types.sum()
        vocab_size = n_types - N_SUFFIX_BUCKETS if self.train_tokens else 0
        return float(self.train_tokens + SMOOTHING_PSEUDOCOUNT * (vocab_size + 1))


def hash_suffixes(words: pa.Array) -> np.ndarray:
    """Hash the last ``SUFFIX_BYTES`` bytes of each word to one of ``N_SUFFIX_BUCKETS`` buckets."""
    data, bounds = strings_to_buffers(words)
    packed = np.zeros(len(words), np.uint64)
    for offset in range(1, SUFFIX_BYTES + 1):
        packed = (packed << np.uint64(8)) | data[
            np.maximum(bounds[1:] - offset, bounds[:-1])
        ]
    return (mix64(packed) % np.uint64(N_SUFFIX_BUCKETS)).astype(np.int32)


def train_class_model(
    documents: DataFrame,
    n_classes: int = 64,
    order: int = 3,
    clustered_words: int | None = None,
    head_words: int = 250_000,
) -> ClassModel:
    """Fit the model on all texts, including duplicates. Null and empty texts contribute only EOS.

    Args:
        clustered_words: If set, cluster at most this many words individually, all from the head.
            By default, every word that meets the minimum count is clustered individually.
        head_words: The maximum number of words to broadcast. Does not affect scores as long as
            the head contains the core vocabulary of the exchange algorithm.
    """
    if (
        order < 1
        or n_classes**order > MAX_CLASS_GRAMS
        or head_words < (clustered_words or 0)
    ):
        raise ValueError(
            "too many class n-grams, or a head smaller than the clustered words"
        )
    texts = documents.select(text_or_empty())
    vocabulary = materialize(_count_words(texts), "vocabulary")
    is_short = octet_length("word") <= MAX_HEAD_WORD_BYTES
    top_words = top_k_by_weight(
        vocabulary.filter(is_short), col("n"), head_words, "word"
    ).toArrow()
    in_tail = (col("n") >= MIN_CLUSTERED_COUNT) & (~is_short | _ranks_after(top_words))
    in_tail &= lit(clustered_words is None)
    non_tail = vocabulary.filter(~in_tail)
    head, unit_suffixes = _collect_head(
        non_tail, top_words, texts.count(), clustered_words
    )
    n_units = len(head.unit_tokens)
    tail, tail_parities = _index_tail_words(vocabulary.filter(in_tail), n_units)

    parities = np.append((unit_suffixes % 2).astype(np.uint8), tail_parities)
    sequences = materialize(_build_unit_sequences(texts, head, tail), "unit-sequences")
    assignments = cluster_words(
        _count_bigrams(sequences, len(parities)), parities, n_classes
    )
    classes = assignments[:n_units].astype(np.int64)

    def assign_classes(batch: pa.RecordBatch) -> dict:
        return {"class": assignments[batch["unit"].to_numpy()].astype(np.int64)}

    tail = map_slices(
        tail, assign_classes, "class long", ["word", "n"], sized_by="word"
    )
    tail = materialize(tail, "tail-classes")
    tail_tokens, tail_types = np.zeros((2, n_classes), np.int64)
    for class_id, n_tokens, n_types in (
        tail.groupBy("class").agg(F.sum("n"), count("*")).collect()
    ):
        tail_tokens[class_id], tail_types[class_id] = n_tokens, n_types

    counts = _count_class_grams(sequences, assignments, n_classes, order)
    is_used = np.bincount(classes, minlength=n_classes) + tail_types > 0
    vocabulary = non_tail.select("word", "n").unionByName(
        tail, allowMissingColumns=True
    )
    transitions = smooth_transitions(counts, is_used)
    return ClassModel(vocabulary, head, classes, transitions, tail_tokens, tail_types)


def smooth_transitions(counts: np.ndarray, is_used: np.ndarray) -> np.ndarray:
    """Interpolate each n-gram order with the next lower order.

    The prior strength for each order is chosen to maximize the leave-one-out log-likelihood.
    """
    probabilities = is_used / is_used.sum()
    for order in range(1, counts.ndim + 1):
        ngram_counts = counts.sum(axis=tuple(range(counts.ndim - order)))
        totals = ngram_counts.sum(axis=-1, keepdims=True)
        aligned = np.broadcast_arrays(ngram_counts, totals, probabilities)
        n, total, p_lower = (values[ngram_counts > 0] for values in aligned)
        strengths = np.geomspace(0.5, 1e8, 40)
        scores = [
            n @ np.log((n - 1 + prior * p_lower) / (total - 1 + prior))
            for prior in strengths
        ]
        prior = strengths[np.argmax(scores)]
        probabilities = (ngram_counts + prior * probabilities) / (totals + prior)
    return probabilities


def score_texts(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Score each input row with the model. A null or empty text has a single EOS token.

    Columns: ``doc_id``; ``n_tokens``; ``n_known``, the number of tokens seen in training;
    ``score``, the text's log10 probability; ``perplexity``; and ``base_score``, the log10
    probability under a unigram model with the same word count smoothing.
    """
    transitions = model.transitions.ravel()
    class_masses = model.class_masses
    n_classes = len(class_masses)
    order = model.transitions.ndim
    head = model.head
    head_counts = np.append(head.unit_tokens[_EOS_ID], head.word_counts)
    head_classes = model.classes[np.append(_EOS_ID, head.word_units)]
    suffix_classes = model.classes[head.ending_units]

    def score_slice(row: pa.RecordBatch) -> dict:
        codes, suffixes, values = _decode_slice(row)
        counts, classes = np.divmod(values, n_classes)
        counts = np.append(head_counts, counts)
        classes = np.where(classes == _EOS_ID, suffix_classes[suffixes], classes)
        sequence = np.append(head_classes, classes)[codes]
        class_terms = (
            transitions[_pack_ngrams(sequence, n_classes, order)]
            / class_masses[sequence]
        )
        bounds = np.append(0, np.flatnonzero(codes == _EOS_ID) + 1)
        return {
            "doc_id": row["doc_id"].flatten(),
            "n_tokens": np.diff(bounds),
            "n_known": np.add.reduceat(
                (counts > 0)[codes], bounds[:-1], dtype=np.int64
            ),
            "by_word": np.add.reduceat(
                np.log10(counts + SMOOTHING_PSEUDOCOUNT)[codes], bounds[:-1]
            ),
            "by_class": np.add.reduceat(np.log10(class_terms), bounds[:-1]),
        }

    texts = documents.select(doc_id(), text_or_empty())
    count_and_class = col("n") * n_classes + coalesce("class", lit(_EOS_ID))
    slices = _encode_slices(
        texts, head, model.vocabulary.withColumn("value", count_and_class), ["doc_id"]
    )
    sum_fields = "n_tokens long, n_known long, by_word double, by_class double"
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {sum_fields}"
    keep_cols = ["doc_id", "n_tokens", "n_known"]
    word_score = col("by_word")
    score = word_score + col("by_class")
    return map_slices(
        slices, score_slice, schema, sized_by="codes", limit=_ONE_ROW
    ).select(
        *keep_cols,
        (word_score - col("n_tokens") * log10(lit(model.unigram_mass))).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )


def _encode_slices(
    texts: DataFrame,
    head: HeadVocabulary,
    lookup_df: DataFrame,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Encode each slice of texts as a row for :func:`_decode_slice`, with ``keep_cols`` as arrays.

    The ``value`` of each distinct ``word`` outside the head is looked up in ``lookup_df`` once per
    slice, regardless of how often the word occurs.
    """
    head_words = head.words
    n_buckets = get_shuffle_partitions(texts)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        tokens = TokenBatch.of(batch["text"])
        codes = 1 + pc.index_in(tokens.words, head_words).fill_null(-1).to_numpy()
        non_head = np.flatnonzero(codes == 0)
        buckets, blocks, indices = partition_words(
            tokens.words.take(non_head), n_buckets
        )
        non_head = non_head[np.concatenate(indices)] if indices else non_head
        codes[non_head] = 1 + len(head_words) + np.arange(len(non_head))
        return {
            name: to_list_array(batch[name], np.array([0, len(batch)]))
            for name in keep_cols
        } | {
            "codes": [pack(np.append(codes, _EOS_ID)[tokens.indices])],
            "endings": [pack(hash_suffixes(tokens.words.take(non_head)))],
            "bucket": [buckets],
            "words": [blocks],
        }

    keep_fields = "".join(
        f"{name} array<{dtype}>, " for name, dtype in texts.dtypes if name in keep_cols
    )
    schema = f"{keep_fields}codes binary, endings binary, bucket array<long>, words array<binary>"
    slices = map_slices(texts, encode_batch, schema, limit=_SLICE_BYTES)
    slices = materialize(
        slices.withColumn("row", monotonically_increasing_id()), "lm-texts"
    )
    return with_lookup_results(slices, lookup_df, n_buckets)


def _decode_slice(row: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a slice's token codes, and the suffix buckets and lookup values of its non-head words.

    Codes are assigned in order: EOS, head words, then non-head words.
    """
    codes, suffixes = (
        unpack(row[name][0].as_py(), 1)[0] for name in ("codes", "endings")
    )
    return codes, suffixes, unpack_lookup_results(row["answers"][0].as_py())


def _build_unit_sequences(
    texts: DataFrame, head: HeadVocabulary, tail: DataFrame
) -> DataFrame:
    """Pack the unit ID of every token into ``units``, without splitting a text across rows."""
    head_units = np.append(_EOS_ID, head.word_units)
    suffix_units = head.ending_units

    def map_to_units(row: pa.RecordBatch) -> dict:
        codes, suffixes, units = _decode_slice(row)
        units = np.where(units == _EOS_ID, suffix_units[suffixes], units)
        return {"units": [pack(np.append(head_units, units)[codes])]}

    slices = _encode_slices(texts, head, tail.withColumnRenamed("unit", "value"))
    return map_slices(
        slices, map_to_units, "units binary", sized_by="codes", limit=_ONE_ROW
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> dict:
        tokens = TokenBatch.of(batch["text"])
        counts = np.bincount(tokens.indices)[:-1]
        return {
            "word": tokens.words,
            "ending": hash_suffixes(tokens.words),
            "n": counts,
        }

    counts = map_slices(
        texts, count_batch, "word string, ending int, n long", limit=_SLICE_BYTES
    )
    return counts.groupBy("word", "ending").agg(F.sum("n").alias("n"))


def _ranks_after(top_words: pa.Table) -> Column:
    """Test whether a word sorts after all of ``top_words``, by descending count and then word."""
    if not len(top_words):
        return lit(True)
    n = top_words["n"][-1].as_py()
    word = top_words["word"][-1].as_py()
    return (col("n") < n) | ((col("n") == n) & (col("word") > word))


def _collect_head(
    vocabulary: DataFrame, top_words: pa.Table, n_texts: int, n_clustered: int | None
) -> tuple[HeadVocabulary, np.ndarray]:
    """Return the head and each unit's suffix bucket. ``vocabulary`` must exclude tail words."""
    counts = top_words["n"].to_numpy()
    suffixes = top_words["ending"].to_numpy()
    n_clustered = int(np.sum(counts[:n_clustered] >= MIN_CLUSTERED_COUNT))

    tokens = np.zeros(N_SUFFIX_BUCKETS, np.int64)
    types = np.ones(N_SUFFIX_BUCKETS, np.int64)
    suffix_counts = vocabulary.groupBy("ending").agg(F.sum("n"), count("*"))
    for suffix, n_tokens, n_types in suffix_counts.collect():
        tokens[suffix], types[suffix] = n_tokens, n_types + 1
    np.subtract.at(tokens, suffixes[:n_clustered], counts[:n_clustered])
    np.subtract.at(types, suffixes[:n_clustered], 1)

    tokens = np.append(tokens, counts[:n_clustered])
    types = np.append(types, np.ones(n_clustered, int))
    by_frequency = np.argsort(-tokens, kind="stable")
    units = 1 + np.argsort(by_frequency)
    head = HeadVocabulary(
        words=top_words["word"].combine_chunks().cast(pa.large_string()),
        word_counts=counts,
        word_units=np.append(units[N_SUFFIX_BUCKETS:], units[suffixes[n_clustered:]]),
        ending_units=units[:N_SUFFIX_BUCKETS],
        unit_tokens=np.append(n_texts, tokens[by_frequency]),
        unit_types=np.append(1, types[by_frequency]),
    )
    return head, np.append(
        0, np.append(np.arange(N_SUFFIX_BUCKETS), suffixes[:n_clustered])[by_frequency]
    )


def _pack_ngrams(sequence: np.ndarray, base: int, order: int) -> np.ndarray:
    """Pack the n-gram ending at each position into an integer, one base-``base`` digit per symbol.

    Each text is left-padded with EOS.
    """
    ngrams = sequence.astype(np.int64)
    previous = np.roll(sequence, 1)
    for lag in range(1, order):
        ngrams += previous * base**lag
        previous = np.roll(previous, 1) * (previous != _EOS_ID)
    return ngrams


def _index_tail_words(tail: DataFrame, start_id: int) -> tuple[DataFrame, np.ndarray]:
    """Assign consecutive ``unit`` IDs to tail words and return each word's suffix bucket parity."""
    group = 2 * pmod(F.hash("word"), _TAIL_GROUPS // 2) + col("ending") % 2
    tail = tail.withColumn("group", group)
    sizes = np.zeros(_TAIL_GROUPS, np.int64)
    for group_id, size in tail.groupBy("group").count().collect():
        sizes[group_id] = size
    index_in_group = row_number().over(Window.partitionBy("group").orderBy("word")) - 1
    unit = lit(start_id + sizes_to_offsets(sizes))[col("group")] + index_in_group
    parities = np.repeat((np.arange(_TAIL_GROUPS) % 2).astype(np.uint8), sizes)
    return (
        materialize(tail.select("word", "n", unit.alias("unit")), "tail-words"),
        parities,
    )


def _count_bigrams(sequences: DataFrame, n_units: int) -> DataFrame:
    """Count unit bigrams and pack them into the blocks that :func:`cluster_words` expects."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        keys = _pack_ngrams(
            unpack_lookup_results(batch["units"].to_pylist()), n_units, 2
        )
        keys, counts = np.unique(keys, return_counts=True)
        spans = (
            slice(i, i + _BLOCK_BIGRAMS) for i in range(0, len(keys), _BLOCK_BIGRAMS)
        )
        return {
            "block": [
                pack(*np.divmod(keys[span], n_units), counts[span]) for span in spans
            ]
        }

    blocks = map_slices(
        sequences, count_batch, "block binary", sized_by="units", limit=_SLICE_BYTES
    )
    return materialize(blocks, "bigrams")


def _count_class_grams(
    sequences: DataFrame, classes: np.ndarray, n_classes: int, order: int
) -> np.ndarray:
    def count_batch(batch: pa.RecordBatch) -> dict:
        class_sequences = (
            classes[unpack(units, 1)[0]] for units in batch["units"].to_pylist()
        )
        ngrams = (
            _pack_ngrams(seq.astype(np.int64), n_classes, order)
            for seq in class_sequences
        )
        counts = sum(
            np.bincount(packed, minlength=n_classes**order) for packed in ngrams
        )
        return {"key": np.flatnonzero(counts), "n": counts[counts > 0]}

    ngrams = map_slices(
        sequences, count_batch, "key long, n long", sized_by="units", limit=_SLICE_BYTES
    )
    keys, counts = (
        column.to_numpy() for column in ngrams.groupBy("key").sum("n").toArrow().columns
    )
    return np.bincount(keys, counts, n_classes**order).reshape((n_classes,) * order)
