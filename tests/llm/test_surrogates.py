"""Tests for PII replacement. All names, addresses, numbers and credentials are synthetic."""

import ipaddress
import re
from collections import Counter

import pytest
import regex

from stridesieve.llm.pii_entities import GIVEN_NAMES
from stridesieve.llm.surrogates import derive_corpus_secret, replace_pii
from tests.frames import get_physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

PII_SAMPLES = [
    ("email", "Kim.Lee+7@mail.example.org"),
    ("email", "пётр@пример.рф"),
    ("phone", "+1 (415) 555-0100"),
    ("phone", "+49 30 1234 5678"),
    ("phone", "+4915112345678"),
    ("card", "4111 1111 1111 1111"),
    ("card", "4111111111111122"),
    ("ssn", "078-05-1120"),
    ("ipv4", "203.0.113.77"),
    ("ipv6", "2001:db8::8a2e:370:7334"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "GB82WEST12345698765432"),
    ("secret", "ghp_" + "aB3dE5" * 6),
]
TEXTS = {
    100: "Mary Quibble met Mr. John Quibble. Later, QUIBBLE thanked Mary.",
    101: "Иван Петров и Анна Петрова",
    102: "Call 415.555.0100 or write to kim.lee+7@MAIL.example.org, card 4111-1111-1111-1111.",
    103: 'TOKEN = "0B96A8C8D79C4A5085C9" +1 (826) 555-4081 190.137.223.204###',
    104: f"{generate_text(1, 30_000)} 203.0.113.77",
    105: "Version 1.2.3.4.5 of 2024-05-06 costs 3.1415926535897932 in Paris. The key: wonderful.",
}
ROWS = [
    *((n, f"😀 see {value}, please") for n, (_, value) in enumerate(PII_SAMPLES)),
    *TEXTS.items(),
    *[(200, "twice 078-05-1120")] * 2,
    (200, "other 203.0.113.77"),
]


@pytest.fixture(scope="module")
def result(spark):
    return replace_pii(documents(spark, [*ROWS, *EDGE_CASE_ROWS]), "one")


@pytest.fixture(scope="module")
def rows(result):
    return result.collect()


@pytest.fixture(scope="module")
def surrogates(rows):
    return {row.doc_id: [entity.surrogate for entity in row.entities] for row in rows}


def shape(text):
    return regex.sub(
        r"\d", "9", regex.sub(r"\p{Lu}", "A", regex.sub(r"\p{Ll}", "a", text))
    )


def luhn(number):
    digits = [int(digit) for digit in re.findall(r"\d", number)[::-1]]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def mod_97(iban):
    symbols = re.findall(r"\w", iban[4:] + iban[:4])
    return int("".join(str(int(symbol, 36)) for symbol in symbols)) % 97


def test_detects_and_replaces_each_pii_type_preserving_format(rows):
    by_id = {row.doc_id: row for row in rows}
    for n, (pii_type, value) in enumerate(PII_SAMPLES):
        ((detected_type, start, end, surrogate),) = by_id[n].entities
        assert (detected_type, start, end) == (pii_type, 6, 6 + len(value))
        assert surrogate != value and shape(surrogate) == shape(value)
        assert by_id[n].text == f"😀 see {surrogate}, please"
        if pii_type in ("card", "iban"):
            checksum = luhn if pii_type == "card" else mod_97
            assert checksum(surrogate) == checksum(value)
        if pii_type.startswith("ip"):
            ipaddress.ip_address(surrogate)


def test_names_preserve_gender_script_and_coreference(surrogates):
    mary, surname, john, same_surname, upper_surname, mary_again = surrogates[100]
    assert (
        mary == mary_again != "Mary" and mary in GIVEN_NAMES["Latin", "female"].split()
    )
    assert john != "John" and john in GIVEN_NAMES["Latin", "male"].split()
    assert surname == same_surname != "Quibble" and upper_surname == surname.upper()

    ivan, male_surname, anna, female_surname = surrogates[101]
    assert (
        ivan in GIVEN_NAMES["Cyrillic", "male"]
        and anna in GIVEN_NAMES["Cyrillic", "female"]
    )
    assert (
        regex.fullmatch(r"\p{Cyrillic}{4}ов", male_surname)
        and female_surname == f"{male_surname}а"
    )
    assert regex.fullmatch(r"\p{Cyrillic}+@\p{Cyrillic}+\.рф", surrogates[1][0])


def test_surrogates_are_consistent_across_documents_and_formats(surrogates):
    phone, email, card = surrogates[102]
    assert re.findall(r"\d", phone) == re.findall(r"\d", surrogates[2][0])[1:]
    assert email.lower() == surrogates[0][0].lower()
    assert card == surrogates[5][0].replace(" ", "-")
    assert surrogates[104] == surrogates[8]


def test_adjacent_mentions_are_not_merged(surrogates):
    expected = ["0B96A8C8D79C4A5085C9", "+1 (826) 555-4081", "190.137.223.204"]
    assert list(map(shape, surrogates[103])) == list(map(shape, expected))


def test_rows_without_pii_are_unchanged_and_duplicates_are_replaced_identically(
    result, rows
):
    clean = Counter((row.doc_id, row.text) for row in rows if row.n_entities == 0)
    assert clean == Counter(row[:2] for row in [*EDGE_CASE_ROWS, (105, TEXTS[105])])
    assert sorted(Counter(row.text for row in rows if row.doc_id == 200).values()) == [
        1,
        2,
    ]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


def test_small_value_space_yields_unique_surrogates_disjoint_from_originals(
    spark, no_broadcast
):
    originals = [f"{user}@{domain}.org" for user in "aeiou" for domain in "aei"]
    docs_df = documents(spark, list(enumerate(originals)))
    replaced = {row.text for row in replace_pii(docs_df, "one", attempts=1).collect()}
    assert len(replaced) == len(originals) and not replaced & set(originals)


def test_surrogates_depend_on_secret_but_not_on_other_documents(spark, surrogates):
    docs_df = documents(spark, ROWS[:1])
    same, other = (
        replace_pii(docs_df, secret).first().entities for secret in ("one", "two")
    )
    assert surrogates[0] == [same[0].surrogate] != [other[0].surrogate]
    with pytest.raises(ValueError):
        replace_pii(docs_df, "")


def test_corpus_secret_depends_only_on_texts(spark):
    versions = [[(1, "a"), (2, None)], [(5, ""), (6, "a")], [(1, "b"), (2, None)]]
    original, reordered, changed = (
        derive_corpus_secret(documents(spark, rows)) for rows in versions
    )
    assert original == reordered != changed


def test_empty_input_returns_empty_output(spark):
    assert replace_pii(documents(spark, []), "one").count() == 0
