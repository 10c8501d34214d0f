"""Corpus pipeline: toxicity filtering, exact and near deduplication, mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the source table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from stridesieve.llm.byte_bpe import ByteBpe, encode_texts
from stridesieve.llm.corpus import read_documents, read_labels, text_or_empty
from stridesieve.llm.exact_dedup import drop_exact_duplicates
from stridesieve.llm.jaccard_join import drop_near_duplicates
from stridesieve.llm.mixing import assign_cyclic_weights, mix_sources
from stridesieve.llm.queries import BYTE_VOCABULARY, SOURCE_WEIGHTS
from stridesieve.llm.tokenizing import resolve_tokenizer_path
from stridesieve.llm.toxicity import COMMON_INSULTS, drop_toxic
from stridesieve.llm.toxicity_training import train_toxicity
from stridesieve.sources.scratch import materialize


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity lexicon on the labelled source documents and drop the documents it flags."""
    training_data = read_documents(spark, sf_dir), read_labels(spark, sf_dir)
    return drop_toxic(docs, train_toxicity(*training_data, seed_terms=COMMON_INSULTS))


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the first. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (five-word shingles, Jaccard 0.8)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target weight."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids, offsets and a round-trip check for each row. Null text has no tokens."""
    bpe = ByteBpe.from_file(resolve_tokenizer_path(BYTE_VOCABULARY))
    metadata_cols = ["doc_id", "lang", "source"]
    df = docs.select(
        *metadata_cols, xxhash64(text_or_empty()).alias("text_hash"), text_or_empty()
    )
    encoded_df = encode_texts(df, bpe, [*metadata_cols, "text_hash"], round_trip=True)
    round_trips = xxhash64("decoded") == col("text_hash")
    token_cols = ["n_tokens", "ids", "starts", "ends"]
    return encoded_df.select(
        *metadata_cols, *token_cols, round_trips.alias("round_trips")
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("exact_dedup", dedup_exact),
    ("near_dedup", dedup_near),
    ("source_mix", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each to avoid recomputation on failure."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
