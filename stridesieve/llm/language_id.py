"""Language identification by interpolated Kneser-Ney character models (Chen and Goodman, 1998).

Spark counts the character 4-grams of every labelled text and derives the continuation counts of the
lower orders. Each language's model is a pair of sorted hash arrays per order. A text is assigned
the language with the lowest per-character cross-entropy.

For calibration, preliminary models are trained with one text in sixteen held out. The held-out set
is used to fit the scale that converts entropies to confidence scores, and the entropy above which a
text is rejected as an unknown language. The final models are trained on all texts.
"""

from __future__ import annotations

import unicodedata
import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from stridesieve.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    map_characters,
    map_slices,
    mix64,
    to_list,
)
from stridesieve.llm.corpus import doc_id, text_or_empty
from stridesieve.llm.ranking import among_smallest_hashes, top_k_by_weight
from stridesieve.operators.projection import union_all
from stridesieve.sources.scratch import materialize

UNDETERMINED = "und"
ORDER = 4
SYMBOL_BITS = 16
MAX_LANGUAGES = 2_000
CALIBRATE_ONE_IN = 16
# Text length, in characters, at which sampling noise doubles the variance of the entropy.
NOISE_LENGTH_SCALE = 200
MIN_SPREAD = 0.01

_SPACE = ord(" ")


class SortedHashArray:
    """A read-only map from 64-bit keys to floats, using binary search over sorted key hashes."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        hashes = mix64(keys)
        order = np.argsort(hashes)
        self._hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self._values = np.append(values[order], default).astype(np.float32)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._hashes, hashes)
        return self._values[np.where(self._hashes[indices] == hashes, indices, -1)]


@dataclass(frozen=True)
class CharacterModels:
    """Discounted n-gram probabilities and context backoff weights, per language and order."""

    languages: Sequence[str]
    tables: Sequence[Sequence[tuple[SortedHashArray, SortedHashArray]]]

    def probabilities(self, ngrams: np.ndarray, language: int) -> np.ndarray:
        """Return the probability of each packed 4-gram's last symbol given the first three."""
        probs = np.full(len(ngrams), 2.0**-SYMBOL_BITS)
        for order, (discounted_probs, backoff_weights) in enumerate(
            self.tables[language], 1
        ):
            ngram = ngrams & np.uint64((1 << SYMBOL_BITS * order) - 1)
            context = ngram >> np.uint64(SYMBOL_BITS)
            probs = (
                discounted_probs.get(mix64(ngram))
                + backoff_weights.get(mix64(context)) * probs
            )
        return probs

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bits per symbol for each text and language, and each text's symbol count."""
        ngrams, offsets = character_grams(texts)
        ngrams = pa.array(ngrams).dictionary_encode()
        distinct = ngrams.dictionary.to_numpy()
        indices = ngrams.indices.to_numpy().astype(np.intp)
        lengths = np.diff(offsets)
        nonempty = np.flatnonzero(lengths)
        entropies = np.zeros((len(texts), len(self.languages)))
        for lang in range(len(self.languages)):
            bits = -np.log2(self.probabilities(distinct, lang))[indices]
            entropies[nonempty, lang] = (
                np.add.reduceat(bits, offsets[nonempty]) / lengths[nonempty]
            )
        return entropies, lengths


@dataclass(frozen=True)
class Calibration:
    """Calibration parameters fitted on the cross-entropies of held-out texts.

    Attributes:
        sharpness: Inverse temperature that scales entropy differences into log odds.
        usual: Median entropy of each language's texts under that language's model.
        spreads: Length-normalized mean absolute deviation from that median, per language.
        distances: Sorted absolute deviations of the texts, in units of their language's spread.
    """

    sharpness: float
    usual: np.ndarray
    spreads: np.ndarray
    distances: np.ndarray

    @classmethod
    def fit(
        cls, entropies: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> Calibration:
        n_texts, n_languages = entropies.shape
        if not n_texts:
            return cls(1.0, np.zeros(n_languages), np.ones(n_languages), np.zeros(0))

        def loss(sharpness: float) -> float:
            # Smooth the labels, as in Platt scaling, to avoid overconfidence on error-free samples.
            log_probs = _log_posteriors(entropies, lengths, sharpness)
            return -log_probs[np.arange(n_texts), labels].sum() - log_probs.mean()

        label_entropies = entropies[np.arange(n_texts), labels]
        samples = (
            label_entropies[labels == language] for language in range(n_languages)
        )
        medians = np.array(
            [np.median(x if len(x) else label_entropies) for x in samples]
        )
        deviations = np.abs(_excess_entropy(label_entropies, medians[labels], lengths))
        # Add the global spread as one pseudo-observation to stabilize languages with few samples.
        totals = np.bincount(labels, deviations, n_languages) + max(
            deviations.mean(), MIN_SPREAD
        )
        spreads = totals / (np.bincount(labels, minlength=n_languages) + 1)
        sharpness = min(np.geomspace(0.01, 30, 40), key=loss)
        return cls(
            float(sharpness), medians, spreads, np.sort(deviations / spreads[labels])
        )

    def typicality(
        self, entropy: np.ndarray, lengths: np.ndarray, preds: np.ndarray
    ) -> np.ndarray:
        """Return the conformal p-value: the fraction of held-out texts at least as extreme."""
        deviation = (
            _excess_entropy(entropy, self.usual[preds], lengths) / self.spreads[preds]
        )
        return 1 - np.searchsorted(self.distances, deviation) / (
            len(self.distances) + 1
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    models: CharacterModels
    calibration: Calibration


def character_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed 4-gram ending at each symbol, and each text's offsets into that array.

    Symbols are lowercase letters, Unicode marks, and a single space after each word.
    """
    padding = ORDER - 1
    symbols, offsets = map_characters(
        [f"{' ' * padding}{text} " for text in to_list(texts)], _encode_character
    )
    is_scored = symbols != _SPACE
    is_scored[1:] |= is_scored[:-1].copy()
    keep_mask = is_scored.copy()
    keep_mask[offsets[:-1, None] + np.arange(padding)] = True

    # In big-endian order, any four consecutive symbols can be read directly as a packed 4-gram.
    filtered = symbols[keep_mask].astype(">u2")
    windows = np.ndarray(
        max(len(filtered) - padding, 0), ">u8", filtered, strides=filtered.strides
    )
    ngrams = windows.astype(np.uint64)[is_scored[keep_mask][padding:]]
    return ngrams, sizes_to_offsets(
        np.add.reduceat(is_scored, offsets[:-1], dtype=np.int64)
    )


def train_identifier(
    documents: DataFrame, max_grams: int | None = None, max_calibration: int = 20_000
) -> LanguageIdentifier:
    """Train an identifier on ``text`` and ``lang``, ignoring rows with no language or no letters.

    Args:
        max_grams: Maximum number of n-grams in the broadcast models; unlimited by default. If it
            is exceeded, the n-grams rarest within their language are pruned with a warning, and
            their probability mass backs off to the lower orders.
        max_calibration: Maximum number of held-out texts to calibrate on, sampled by hash.
    """
    text_hash = xxhash64(text_or_empty())
    labelled = documents.select(
        col("lang").cast("string"),
        (pmod(text_hash, CALIBRATE_ONE_IN) == 0).alias("held_back"),
        text_hash.alias("text_hash"),
        text_or_empty(),
    ).filter("lang IS NOT NULL")
    counts = _count_ngrams(labelled)
    lang_flags = (
        counts.groupBy("lang")
        .agg(F.min("held_back"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_flags) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(language for language, _ in lang_flags)
    # If all of a language's texts are held out, train its preliminary model on them anyway.
    held_out_only_langs = [
        language for language, all_held_out in lang_flags if all_held_out
    ]
    is_train = ~col("held_back") | col("lang").isin(held_out_only_langs)
    preliminary_models = _estimate_models(counts.filter(is_train), languages, max_grams)

    n_held_out = labelled.count() / CALIBRATE_ONE_IN
    is_sampled = among_smallest_hashes(col("text_hash"), max_calibration, n_held_out)
    held_out = labelled.filter(col("held_back") & is_sampled)
    calibration = _calibrate(held_out, preliminary_models, max_calibration)
    return LanguageIdentifier(
        _estimate_models(counts, languages, max_grams), calibration
    )


def identify_languages(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    false_rejection_rate: float = 0.01,
) -> DataFrame:
    """Predict each document's language from its text alone, returning one row per input row.

    Columns: ``doc_id``; ``closest``, the language with the lowest ``cross_entropy``, with ties
    broken by name; ``confidence``, its posterior probability among the known languages;
    ``typicality``, the text's p-value under it; and ``language``, which is ``und`` for a rejected
    text. If a text has no letters or no language was trained, both language columns are ``und``
    and all scores are 0.

    Args:
        false_rejection_rate: The fraction of texts in known languages that may be rejected.
    """
    models = identifier.models
    calibration = identifier.calibration
    names = np.array([*models.languages, UNDETERMINED], object)

    def predict_batch(batch: pa.RecordBatch) -> dict:
        closest = np.full(len(batch), -1)
        entropy, confidence, typicality = np.zeros((3, len(batch)))
        has_letter = np.array(
            [any(map(str.isalpha, text)) for text in to_list(batch["text"])]
        )
        if models.languages and has_letter.any():
            entropies, lengths = models.cross_entropies(
                batch["text"].filter(has_letter)
            )
            preds = entropies.argmin(axis=1)
            min_entropy = entropies.min(axis=1)
            log_probs = _log_posteriors(entropies, lengths, calibration.sharpness)
            closest[has_letter], entropy[has_letter] = preds, min_entropy
            confidence[has_letter] = np.exp(log_probs.max(axis=1))
            typicality[has_letter] = calibration.typicality(min_entropy, lengths, preds)
        return {
            "language": names[np.where(typicality > false_rejection_rate, closest, -1)],
            "closest": names[closest],
            "cross_entropy": entropy,
            "confidence": confidence,
            "typicality": typicality,
        }

    scores = "cross_entropy double, confidence double, typicality double"
    df = documents.select(doc_id(), text_or_empty())
    return map_slices(
        df, predict_batch, f"language string, closest string, {scores}", ["doc_id"]
    )


def _encode_character(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return _SPACE
    code_point = ord(character.lower()[0])
    # Map the rare letters beyond 16 bits into the surrogate range, which never occurs in text.
    return code_point if code_point < 1 << SYMBOL_BITS else 0xD800 + code_point % 0x800


def _count_ngrams(labelled: DataFrame) -> DataFrame:
    """Count each packed highest-order ``gram`` as ``n``, grouped by ``lang`` and ``held_back``."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        languages = batch["lang"].dictionary_encode().indices.to_numpy()
        groups = 2 * languages + batch["held_back"].to_numpy(zero_copy_only=False)
        group_ids, first_indices = np.unique(groups, return_index=True)
        ngrams = (
            character_grams(batch["text"].filter(groups == group))[0]
            for group in group_ids
        )
        group_counts = [pc.value_counts(packed.view(np.int64)) for packed in ngrams]
        row_indices = np.repeat(first_indices, list(map(len, group_counts)))
        labels = {name: batch[name].take(row_indices) for name in ("lang", "held_back")}
        return labels | dict(
            zip(("gram", "n"), pa.concat_arrays(group_counts).flatten())
        )

    counts = map_slices(
        labelled, count_batch, "lang string, held_back boolean, gram long, n long"
    )
    counts = counts.groupBy("lang", "held_back", "gram").agg(F.sum("n").alias("n"))
    return materialize(counts, "character-grams")


def _with_lower_orders(counts: DataFrame) -> DataFrame:
    """Return ``lang``, ``order``, ``gram`` and ``n`` for every n-gram order.

    ``n`` is the raw count at the highest order and the continuation count at lower orders.
    """
    level = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    levels = [level.withColumn("order", lit(ORDER))]
    for order in range(ORDER - 1, 0, -1):
        suffix = col("gram").bitwiseAND((1 << SYMBOL_BITS * order) - 1).alias("gram")
        level = level.groupBy("lang", suffix).agg(count("*").alias("n"))
        levels.append(level.withColumn("order", lit(order)))
    return materialize(union_all(*levels), "kneser-ney-counts")


def _estimate_models(
    ngram_counts: DataFrame, languages: Sequence[str], max_grams: int | None
) -> CharacterModels:
    counts = _with_lower_orders(ngram_counts)
    n1 = count_if(col("n") == 1) + 1
    n2 = count_if(col("n") == 2) + 1
    model_stats = counts.groupBy("lang", "order").agg(
        (n1 / (n1 + 2 * n2)).alias("discount"), F.sum("n").alias("total")
    )
    # Window partitions are bounded: a context has at most one row per symbol.
    context_window = Window.partitionBy(
        "lang", "order", shiftright("gram", SYMBOL_BITS)
    )
    prob = (col("n") - col("discount")) / F.sum("n").over(context_window)
    probs_df = counts.join(broadcast(model_stats), ["lang", "order"]).withColumn(
        "share", prob
    )
    keys = ["lang", "order", "gram"]
    if max_grams is not None and (n_grams := counts.count()) > max_grams:
        warnings.warn(
            f"max_grams keeps only {max_grams} of {n_grams} n-grams", stacklevel=3
        )
        probs_df = top_k_by_weight(probs_df, expr("n / total"), max_grams, *keys)
    probs_table = probs_df.select(*keys, "share").toArrow()

    def build_tables(rows: pa.Table) -> tuple[SortedHashArray, SortedHashArray]:
        ngrams = rows["gram"].to_numpy().view(np.uint64)
        probs = rows["share"].to_numpy()
        contexts, context_indices = np.unique(
            ngrams >> np.uint64(SYMBOL_BITS), return_inverse=True
        )
        backoff_weights = 1 - np.bincount(context_indices, probs)
        return SortedHashArray(ngrams, probs, 0.0), SortedHashArray(
            contexts, backoff_weights, 1.0
        )

    def build_model(language: str) -> list[tuple[SortedHashArray, SortedHashArray]]:
        rows = probs_table.filter(pc.equal(probs_table["lang"], language))
        return [
            build_tables(rows.filter(pc.equal(rows["order"], n)))
            for n in range(1, ORDER + 1)
        ]

    return CharacterModels(languages, list(map(build_model, languages)))


def _calibrate(held_out: DataFrame, models: CharacterModels, limit: int) -> Calibration:
    n_languages = len(models.languages)

    def score_batch(batch: pa.RecordBatch) -> dict:
        entropies, lengths = models.cross_entropies(batch["text"])
        offsets = np.arange(len(batch) + 1) * n_languages
        return {
            "entropies": to_list_array(entropies.ravel(), offsets),
            "length": lengths,
        }

    schema = "entropies array<double>, length long"
    scored = map_slices(held_out, score_batch, schema, ["text_hash", "lang"]).filter(
        "length > 0"
    )
    deduplicated = scored.dropDuplicates(["text_hash", "lang"])
    sample = deduplicated.orderBy("text_hash", "lang").limit(limit).toArrow()
    entropies = (
        pc.list_flatten(sample["entropies"])
        .to_numpy()
        .reshape(len(sample), n_languages)
    )
    labels = pc.index_in(
        sample["lang"], pa.array(models.languages, pa.string())
    ).to_numpy()
    return Calibration.fit(entropies, sample["length"].to_numpy(), labels)


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    logits = -sharpness * np.sqrt(lengths)[:, None] * entropies
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _excess_entropy(
    entropy: np.ndarray, medians: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return (entropy - medians) / np.sqrt(1 + NOISE_LENGTH_SCALE / lengths)
