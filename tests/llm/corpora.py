"""Small test corpora. All texts, people, accounts and keys in them are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.frames import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_bits _salt _word block copies doc_key draw entities fingerprint held_back ids keep_id kept "
    "key n_tokens normal origin page rank row score set_id size term text_hash toxic weight word"
).split()


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame of (id, text, language, source) rows, plus columns with conflicting names."""
    return make_df(spark, DOCUMENT_SCHEMA, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def generate_text(
    seed: int, n_words: int, syllables: str = "ba de fi go ku la me ni po ru sa te"
) -> str:
    """Generate a text of random pseudowords, each one to four syllables long."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (None, generate_text(901, 30), "aa", "web"),
    (None, None, None, None),
    (9001, None, "aa", "web"),
    (9002, "", "aa", None),
    (9003, " \t\r\n", None, "web"),
    (9004, generate_text(904, 40_000), "aa", "books"),
    (9005, generate_text(905, 30), "aa", "web"),
    (9005, generate_text(905, 30), "aa", "web"),
    (9006, generate_text(906, 30), "aa", "web"),
    (9006, generate_text(907, 30), "aa", None),
    (-(2**63), "Ünï 漢字 😀 é \x00 İß it's 12,5", "aa", "web"),
    (2**63 - 1, "x" * 5_000, "aa", "web"),
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def id_order(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))
