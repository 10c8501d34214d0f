"""Pseudonymize PII with keyed surrogates that preserve its type, gender, script and format.

Each entity maps to one surrogate across the corpus, which preserves referential integrity between
mentions of the same person or account. The surrogate is derived from the entity's HMAC and is
regenerated if it collides with a real entity or another surrogate, so the mapping is one-to-one.
Known given names are instead permuted within their gender and script, which cannot collide.

Intermediate tables store only HMACs and templates, never raw PII.
"""

from __future__ import annotations

import hmac
import json
from collections.abc import Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    expr,
    format_string,
    from_json,
    initcap,
    left,
    length,
    lit,
    lower,
    overlay,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from stridesieve.functions.binding import let
from stridesieve.functions.pseudonyms import hmac_sha256
from stridesieve.llm import pii_entities
from stridesieve.llm.corpus import doc_id, doc_key, text_or_empty
from stridesieve.llm.joins import join_lookup, split_by_bloom_filter
from stridesieve.operators.projection import with_column_no_pushdown, union_all
from stridesieve.sources.scratch import materialize

# Candidate replacement characters for each template placeholder.
ALPHABETS = {
    "one": "1",
    "leading": "23456789",
    "digit": "0123456789",
    "hex": "abcdef",
    "vowel": "aeiou",
    "consonant": "bcdfghjklmnprstvwz",
    "cyrillic vowel": "аеиоуя",
    "cyrillic consonant": "бвгдзклмнпрстфхчш",
    "greek vowel": "αεηιουω",
    "greek consonant": "βγδθκλμνπρτφχ",
    "arabic": "بتجحدرزسشعفقكلمنهوي",
    "hebrew": "אבגדהוזחטילמנסעפקרשת",
    "han": "王李张刘陈杨黄赵吴周明华文志国春海林",
    "hangul": "김이박최정강조윤민서준지현수영호",
}

# Regex for the characters each placeholder replaces. The first match takes precedence.
CHARACTER_CLASSES = {
    "digit": r"\p{N}",
    "vowel": "[aeiouà-åè-ïò-öù-ü]",
    "cyrillic vowel": "[аеёиоуыэюя]",
    "cyrillic consonant": r"\p{IsCyrillic}",
    "greek vowel": "[αάεέηήιίοόυύωώ]",
    "greek consonant": r"\p{IsGreek}",
    "arabic": r"\p{IsArabic}",
    "hebrew": r"\p{IsHebrew}",
    "han": r"\p{IsHan}",
    "hangul": r"\p{IsHangul}",
    "consonant": r"\p{L}",
}

_PLACEHOLDER = {name: chr(0xE000 + index) for index, name in enumerate(ALPHABETS)}
_ENTITIES = "array<struct<kind: string, start: long, end: long, surrogate: string>>"


def replace_pii(documents: DataFrame, secret: str, attempts: int = 12) -> DataFrame:
    """Replace the PII in each document with surrogates.

    Returns one row per input row with ``doc_id``, the rewritten ``text``, ``n_entities`` and
    ``entities``. ``entities`` lists each mention's kind, its code point span in the original text,
    and its surrogate. Texts without mentions, including null and empty texts, are returned
    unchanged. Duplicate rows are rewritten identically.

    Args:
        secret: The HMAC key. It appears in the query plan, so restrict access to the event log too.
        attempts: Number of attempts to generate a surrogate in the entity's original format. If
            they all collide, each further attempt adds one character.
    """
    if not secret:
        raise ValueError("surrogates need a secret")
    texts = documents.select(doc_id(), doc_key(), col("text").cast("string"))
    mentions = materialize(_find_mentions(texts, secret), "mentions")
    surrogates = _generate_surrogates(
        mentions.filter("preset IS NULL"), secret, attempts
    )

    core = coalesce("preset", "surrogate").alias("core")
    plan = sort_array(collect_list(struct("start", "kind", "head", "tail", core)))
    replacements = (
        join_lookup(mentions, surrogates, ["entity"], "left")
        .groupBy("doc_key")
        .agg(plan.alias("plan"))
    )
    replacements = materialize(replacements, "replacements")

    candidates, unchanged = split_by_bloom_filter(texts, replacements.select("doc_key"))
    rewritten = _rewrite_texts(candidates.join(replacements, "doc_key", "left"))
    result = rewritten.union(
        unchanged.select("doc_id", "text", array().cast(_ENTITIES))
    )
    return result.select(
        "doc_id", "text", size("entities").alias("n_entities"), "entities"
    )


def derive_corpus_secret(documents: DataFrame) -> str:
    """Derive a secret key that can only be computed from the full set of original texts.

    This makes runs over the same corpus reproducible without key management. The key is weak if
    the corpus contains so little PII that all of it could be brute-forced at once.
    """
    digests = documents.select(sha2(text_or_empty(), 256).alias("digest"))
    chunks = (conv(substring("digest", 1 + 16 * i, 16), 16, 10) for i in range(4))
    sums = digests.agg(
        *(F.sum(chunk.cast("decimal(38, 0)")) for chunk in chunks)
    ).first()
    return ":".join(map(str, sums))


def _with_mentions(texts: DataFrame, only_if_any: bool = False) -> DataFrame:
    """Add a ``mentions`` column, and a ``gaps`` column with the text around and between them."""
    df = with_column_no_pushdown(
        texts, "names", pii_entities.extract_introduced_names(col("text"))
    )
    df = df.withColumn("pattern", pii_entities.mention_pattern(col("names")))
    df = with_column_no_pushdown(
        df, "mentions", regexp_extract_all("text", "pattern", 0)
    )
    if only_if_any:
        df = df.filter("size(mentions) > 0")
    return df.withColumn("gaps", split("text", col("pattern")))


def _find_mentions(texts: DataFrame, secret: str) -> DataFrame:
    """Return one row per mention in each distinct (id, text), with its entity id and template."""
    segments = zip_with(
        "mentions",
        "gaps",
        lambda mention, gap: struct(mention.alias("mention"), length(gap).alias("gap")),
    )
    mentions = _with_mentions(texts, only_if_any=True).select(
        "doc_key", posexplode(segments)
    )
    mentions = mentions.select("doc_key", "pos", "col.*").filter("mention IS NOT NULL")
    mentions = with_column_no_pushdown(
        mentions, "parts", pii_entities.parse_mention(col("mention"))
    )
    mentions = mentions.select("*", "parts.*", length("mention").alias("length"))

    core = lower(expr("substr(mention, head + 1, length - head - tail)"))
    canonical = when(col("ignores_punctuation"), _alphanumerics(core)).otherwise(core)
    preset = _constant_map(_permute_given_names(secret))[lower("mention")]
    mentions = with_column_no_pushdown(mentions, "canonical", canonical).withColumn(
        "preset", preset
    )
    metadata = mentions.select(
        *("doc_key", "pos", "gap", "length", "kind", "preset"),
        expr("if(preset IS NULL, head, 0) AS head"),
        expr("if(preset IS NULL, tail, 0) AS tail"),
        _entity_id(col("canonical"), secret).alias("entity"),
        _build_template(col("canonical")).alias("template"),
    )
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("doc_key").orderBy("pos")
    )
    return (
        metadata.distinct().withColumn("start", end - col("length")).drop("gap", "pos")
    )


def _entity_id(canonical: Column, secret: str) -> Column:
    return unhex(hmac_sha256(concat_ws(":", "kind", canonical), secret))


def _build_template(canonical: Column) -> Column:
    """Replace each letter and digit of the canonical value with a placeholder."""
    kind = col("kind")
    digit = _PLACEHOLDER["digit"]
    leading = _PLACEHOLDER["leading"]
    octets = regexp_replace(canonical, r"\d{3}", _PLACEHOLDER["one"] + 2 * digit)
    is_hex = kind.isin("ipv6", "secret") & canonical.rlike(r"^[\da-f:-]+$")
    template = (
        when(kind == "ipv4", regexp_replace(octets, r"\d\d", leading + digit))
        .when(kind.isin("phone", "ssn"), regexp_replace(canonical, r"^\d", leading))
        .when(is_hex, regexp_replace(canonical, "[a-f]", _PLACEHOLDER["hex"]))
        .otherwise(regexp_replace(canonical, r"\p{M}", ""))
    )
    for name, pattern in CHARACTER_CLASSES.items():
        template = regexp_replace(template, pattern, _PLACEHOLDER[name])
    return template


def _permute_given_names(secret: str) -> dict[str, str]:
    """Map each given name to the next name of the same script and gender, in cyclic HMAC order."""
    successors = {}
    for names in pii_entities.GIVEN_NAMES.values():
        ordered = sorted(
            names.lower().split(),
            key=lambda name: hmac.digest(secret.encode(), name.encode(), "sha256"),
        )
        successors.update(zip(ordered, ordered[1:] + ordered[:1]))
    return successors


def _generate_surrogates(mentions: DataFrame, secret: str, attempts: int) -> DataFrame:
    """Generate a unique ``surrogate`` core per ``entity``, breaking ties by lowest entity id."""
    pending = materialize(
        mentions.select("entity", "kind", "template").distinct(), "entities"
    )
    reserved_ids = pending.select(col("entity").alias("claim"))
    n_pending = pending.count()
    results = []
    for attempt in count():
        candidate = _fill_template(attempt, extra=max(attempt - attempts + 1, 0))
        assigned = (
            with_column_no_pushdown(pending, "surrogate", candidate)
            .withColumn("claim", _entity_id(col("surrogate"), secret))
            .join(reserved_ids, "claim", "left_anti")
            .groupBy("claim", "surrogate")
            .agg(F.min("entity").alias("entity"))
        )
        assigned = materialize(assigned, "surrogates")
        results.append(assigned.select("entity", "surrogate"))
        n_pending -= assigned.count()
        if not n_pending:
            return union_all(*results)
        reserved_ids = reserved_ids.union(assigned.select("claim"))
        pending = materialize(pending.join(assigned, "entity", "left_anti"), "entities")


def _fill_template(attempt: int, extra: int) -> Column:
    alphabets = _constant_map(
        {_PLACEHOLDER[name]: letters for name, letters in ALPHABETS.items()}
    )
    last_placeholder = regexp_extract("template", r"(\p{Co})\P{Co}*$", 1)
    padding = when(last_placeholder != "", last_placeholder).otherwise(
        _PLACEHOLDER["digit"]
    )
    symbols = split(concat("template", repeat(padding, extra)), "")

    def fill_placeholder(symbol: Column, position: Column) -> Column:
        letters = coalesce(alphabets[symbol], symbol)
        letter_index = pmod(xxhash64("entity", lit(attempt), position), length(letters))
        return substr(letters, letter_index.cast("int") + 1, lit(1))

    return array_join(transform(symbols, fill_placeholder), "")


def _rewrite_texts(texts_with_plan: DataFrame) -> DataFrame:
    def build_entity(mention: Column, replacement: Column) -> Column:
        end = replacement["start"] + length(mention)
        return struct(
            replacement["kind"],
            replacement["start"],
            end,
            _render_surrogate(mention, replacement),
        )

    entities = zip_with("mentions", "plan", build_entity).cast(_ENTITIES)
    entities = coalesce(entities, array().cast(_ENTITIES))
    df = with_column_no_pushdown(_with_mentions(texts_with_plan), "entities", entities)
    segments = zip_with(
        "gaps",
        "entities.surrogate",
        lambda gap, surrogate: concat_ws("", gap, surrogate),
    )
    return df.select("doc_id", array_join(segments, "").alias("text"), "entities")


def _render_surrogate(mention: Column, replacement: Column) -> Column:
    """Format the entity's surrogate to match this mention."""
    kind = replacement["kind"]
    core = replacement["core"]
    prefix = left(mention, replacement["head"])
    suffix = right(mention, replacement["tail"])
    original = substr(
        mention,
        replacement["head"] + 1,
        length(mention) - replacement["head"] - replacement["tail"],
    )
    cased_name = when(mention == upper(mention), upper(core)).otherwise(initcap(core))
    formatted = concat(
        prefix,
        when(kind == "name", cased_name).otherwise(_copy_formatting(core, original)),
        suffix,
    )
    return let(formatted, lambda surrogate: _with_checksum(surrogate, mention, kind))


def _copy_formatting(core: Column, original: Column) -> Column:
    """Apply the punctuation and case of ``original`` to the letters and digits of ``core``."""

    def append_char(acc: Column, char: Column) -> Column:
        output, remaining = acc[0], acc[1]
        next_char = left(remaining, lit(1))
        cased = when(char.rlike(r"\p{Lu}"), upper(next_char)).otherwise(next_char)
        replaced = array(concat(output, cased), substr(remaining, lit(2)))
        copied = array(concat(output, char), remaining)
        return when(char.rlike(r"[\p{L}\p{N}]"), replaced).otherwise(copied)

    initial = array(lit(""), _alphanumerics(core))
    return aggregate(
        split(original, ""), initial, append_char, lambda acc: array_join(acc, "")
    )


def _with_checksum(surrogate: Column, original: Column, kind: Column) -> Column:
    """Set the check digits so that the surrogate is valid if and only if the original is."""
    luhn_delta = pii_entities.luhn_remainder(original) - pii_entities.luhn_remainder(
        surrogate
    )
    luhn_digit = pmod(luhn_delta + right(surrogate, lit(1)).cast("int"), 10).cast(
        "string"
    )
    iban_delta = pii_entities.iban_remainder(original) - pii_entities.iban_remainder(
        surrogate
    )
    iban_digits = pmod(iban_delta + substring(surrogate, 3, 2).cast("int") - 2, 97) + 2
    return (
        when(kind == "card", overlay(surrogate, luhn_digit, length(surrogate)))
        .when(kind == "iban", overlay(surrogate, format_string("%02d", iban_digits), 3))
        .otherwise(surrogate)
    )


def _alphanumerics(text: Column) -> Column:
    return regexp_replace(text, r"[^\p{L}\p{N}]", "")


def _constant_map(values: Mapping[str, str]) -> Column:
    return from_json(lit(json.dumps(values)), "map<string, string>")
