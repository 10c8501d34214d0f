"""Predefined queries that run the text operators on a directory of ``documents`` and ``labels``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, concat_ws, crc32, lit, sha2, to_json
from tokenizers import Tokenizer

from stridesieve.llm.byte_bpe import ByteBpe, encode_texts
from stridesieve.llm.class_lm import score_texts, train_class_model
from stridesieve.llm.corpus import in_fold, read_documents, read_labels
from stridesieve.llm.exact_dedup import HashIndex
from stridesieve.llm.jaccard_join import jaccard_join
from stridesieve.llm.language_id import identify_languages, train_identifier
from stridesieve.llm.mixing import assign_cyclic_weights, mix_sources
from stridesieve.llm.surrogates import derive_corpus_secret, replace_pii
from stridesieve.llm.token_files import read_token_files, write_token_files
from stridesieve.llm.tokenizing import resolve_tokenizer_path
from stridesieve.llm.toxicity import COMMON_INSULTS, THRESHOLD, score_toxicity
from stridesieve.llm.toxicity_training import train_toxicity
from stridesieve.session import SECRET_SETTING
from stridesieve.sources.scratch import scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_ID = 2


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with surrogates keyed by the session's masking secret.

    If no secret is configured, the key is derived from the original texts.
    """
    documents = read_documents(spark, data_dir)
    secret = spark.conf.get(SECRET_SETTING, None) or derive_corpus_secret(documents)
    return replace_pii(documents, secret)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a mix with round-robin source weights 1, 2, 3."""
    documents = read_documents(spark, data_dir)
    return mix_sources(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    ).report()


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, and return digests of the token ids, bytes and offsets."""
    bpe = ByteBpe.from_file(resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    encoded = encode_texts(read_documents(spark, data_dir), bpe, round_trip=True)
    ids, starts, ends = (
        btrim(to_json(col), lit("[]")) for col in ("ids", "starts", "ends")
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2(ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        sha2(concat_ws(";", starts, ends), 256).alias("offsets_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text for toxicity using a lexicon trained on 75% of the labels."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    labels = read_labels(spark, data_dir).filter(~held_out)
    model = train_toxicity(documents, labels, COMMON_INSULTS)
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "hits",
    )


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset and checksum."""
    path = path or scratch_path(spark, "tokens")
    tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir)
    )
    write_token_files(read_documents(spark, data_dir), path, tokenizer, END_ID)
    stored = read_token_files(spark, path, packed=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 75% of the texts, then predict each text's language and flag rejections."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    identifier = train_identifier(documents.filter(~held_out))
    return identify_languages(documents, identifier).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("closest").alias("lang_pred"),
        F.col("confidence").alias("score"),
        (F.col("language") != F.col("closest")).alias("rejected"),
        "cross_entropy",
        "typicality",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with a class trigram model trained on 90% of them, and a unigram baseline."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(10, 0)
    model = train_class_model(documents.filter(~held_out))
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similarity links."""
    clusters = jaccard_join(read_documents(spark, data_dir)).classes()
    return clusters.select("doc_id", "class_id", "n_links", "class_size", "copy_of")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept when deduplicating on whitespace-normalized text."""
    return HashIndex.build(read_documents(spark, data_dir)).groups().drop("doc_key")


EXACT_COPIES_SQL = r"""
WITH normal AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM normal WINDOW same AS (PARTITION BY text)
"""
