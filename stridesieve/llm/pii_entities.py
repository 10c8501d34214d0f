"""PII entity types and the column expressions that detect them in text.

A *mention* is one occurrence of PII. Its *head* (prefix) and *tail* (suffix) are non-identifying,
such as a country code, a top-level domain or a gendered surname suffix. The *core* between them is
the identifying part. Mentions with the same type and canonical core refer to the same *entity*.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    conv,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    reverse,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

# Common given names by script and gender. One followed by a surname marks a person's name.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Camille Carmen Claire Elizabeth Emily Emma Isabel Jane Jennifer Julia Laura "
        "Linda Lucía Maria María Marie Mary Olivia Sabine Sarah Sophie Susan"
    ),
    ("Latin", "male"): (
        "Andreas Antonio Bob Carlos Daniel David François Hans Jacques James John José Juan Klaus "
        "Luis Michael Paul Peter Pierre Richard Robert Stefan Thomas William"
    ),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("Greek", "female"): "Αικατερίνη Άννα Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}

# Honorifics that precede a person's name.
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Madame Mme Monsieur Señor Señora Sr Sra".split()
)

# Gendered suffixes of Slavic, Greek, Nordic and Romance names.
GENDERED_ENDING = (
    "(?:[oe]va?|sk[aiy]|skaya|[ое]ва?|ина?|ский|ская|ος|ης|ας|ου|son|dóttir|[aoаяαη])"
)

_START = r"(?<![\p{LC}\p{N}_])"
_END = r"(?![\p{LC}\p{N}])"
_CAPITALIZED = r"\p{Lu}(?:['’]\p{Lu})?[\p{L}\p{M}]{1,40}+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_KEY_PREFIX = "(?:AKIA|ASIA|gh[pousr]_|sk-|sk_live_|xox[abp]-)"
_KEY_LABEL = (
    r"""(?<=[:="'] ?)(?<=(?i:token|key|secret|password|passwd)["']? ?[:=] ?["']?)"""
)


@dataclass(frozen=True)
class EntityType:
    """The Java regular expressions that match one type of PII.

    Attributes:
        context: A lookbehind for types that can't be recognized from the mention alone.
        ignores_punctuation: Whether cores that differ only in punctuation are the same entity.
    """

    name: str
    pattern: str
    head: str = ""
    tail: str = ""
    ignores_punctuation: bool = False
    context: str = ""


ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:(?=[\p{LC}\d_])|(?<!\p{L}))[\p{L}\d_][\p{L}\p{M}\d._%+-]{0,255}+"
        r"@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{LC}{2,24}",
        tail=r"\.\p{L}+",
    ),
    EntityType("secret", _KEY_PREFIX + r"[\w-]{16,4096}+", head=_KEY_PREFIX),
    EntityType(
        "iban",
        r"[A-Z]{2}\d\d(?= ?[A-Z]{0,4} ?\d{3})(?: ?[A-Z\d]{4}){2}(?: ?(?![A-Z]{4})[A-Z\d]{4}){1,5}"
        r"(?: ?\d{1,3})?",
        head=".{4}",
        ignores_punctuation=True,
    ),
    EntityType(
        "card",
        r"\d(?<!\d[.,]\d)\d{3}(?:\d{11,12}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
        head=r"\d",
        tail=r"\d",
        ignores_punctuation=True,
    ),
    EntityType("ssn", r"\d{3}-\d\d-\d{4}", ignores_punctuation=True),
    EntityType("ipv4", rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityType(
        "ipv6",
        rf"\p{{XDigit}}{{4}}:(?:(?:{_HEXTET}:){{6}}|(?:{_HEXTET}:){{0,5}}:(?:{_HEXTET}:){{0,5}})"
        + _HEXTET,
    ),
    EntityType(
        "phone",
        r"(?=[+(\d])(?:(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d{8,15}"
        r"|\+\d{1,3}[ .-](?:\(\d{1,4}\) ?)?\d{1,4}(?:[ .-]?\d{2,4}){2,4}(?!\.\d))",
        head=r"(?:\+\d{1,3}(?=\D)|\+\d*?(?=\d{1,10}$))?\D*0?",
        ignores_punctuation=True,
    ),
    EntityType(
        "secret",
        r"(?=[\w+/-]{16}|[a-zA-Z_+/-]*+\d)[\w+/-]{8,4096}+",
        context=_KEY_LABEL,
    ),
)
NAME_ENTITY_TYPE = EntityType(
    "name", _CAPITALIZED, tail=f"(?:(?<=...){GENDERED_ENDING})?"
)


def extract_introduced_names(text: Column) -> Column:
    """Extract the distinct parts of names that follow a title or start with a known given name."""
    given_names = "|".join(" ".join(GIVEN_NAMES.values()).split())
    full_name = rf"{_CAPITALIZED}(?:[ -]{_CAPITALIZED}){{0,2}}"
    prefix = (
        rf"(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}|(?=(?:{given_names}) {_CAPITALIZED})"
    )
    pattern = rf"(?=\p{{Lu}}){_START}(?:{prefix})({full_name})"
    names = array_join(regexp_extract_all(text, lit(pattern)), " ")
    return array_remove(array_distinct(split(names, "[ -]")), "")


def mention_pattern(names: Column) -> Column:
    """Build the regex that matches a text's mentions, including every occurrence of ``names``."""
    patterns = "|".join(
        entity_type.context + entity_type.pattern for entity_type in ENTITY_TYPES
    )
    names_re = array_join(concat(array(lit("")), names), "|")
    return concat(
        lit(f"{_START}(?:{patterns}"), names_re, upper(names_re), lit(f"){_END}")
    )


def parse_mention(mention: Column) -> Column:
    """Parse a mention into ``kind``, ``head`` and ``tail`` lengths, and ``ignores_punctuation``."""

    def match_length(pattern: str) -> Column:
        return length(regexp_extract(mention, pattern, 0))

    def parse_as(entity_type: EntityType) -> Column:
        return struct(
            lit(entity_type.name).alias("kind"),
            match_length(f"^{entity_type.head}").alias("head"),
            match_length(f"{entity_type.tail}$").alias("tail"),
            lit(entity_type.ignores_punctuation).alias("ignores_punctuation"),
        )

    cases = (
        when(mention.rlike(f"^(?:{t.pattern})$"), parse_as(t)) for t in ENTITY_TYPES
    )
    return coalesce(*cases, parse_as(NAME_ENTITY_TYPE))


def luhn_remainder(number: Column) -> Column:
    """Compute the Luhn checksum, which is 0 for a valid card number."""
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    digits = reverse(regexp_extract_all(number, lit(r"\d"), 0)).cast("array<int>")
    values = transform(digits, lambda d, i: when(i % 2 == 1, doubled[d]).otherwise(d))
    return aggregate(values, lit(0), lambda acc, x: (acc + x) % 10)


def iban_remainder(number: Column) -> Column:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""
    rotated = concat(substr(number, lit(5)), left(number, lit(4)))
    chars = regexp_extract_all(rotated, lit(r"\w"), 0)
    values = transform(chars, lambda char: conv(char, 36, 10).cast("int"))
    return aggregate(
        values, lit(0), lambda acc, x: (acc * when(x < 10, 10).otherwise(100) + x) % 97
    )
