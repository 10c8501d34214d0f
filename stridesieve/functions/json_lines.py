"""Strict JSON Lines parsing with Spark's built-in parser.

``from_json`` is more lenient than the feeds allow. It ignores text after the first object, and it
can't accept bare ``NaN`` without also accepting quoted ``"NaN"`` and ``Infinity``. When parsed as
strings, quoted and unquoted values are indistinguishable, and floats are reformatted. The strict
parser therefore first adds a type prefix to every string in the line, and quotes every number with
a different prefix. Each value is then parsed as a *token* whose first character identifies its
JSON type: ``{"x": "1", "y": 1.50}`` yields the tokens ``s1`` and ``n1.50``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    map_keys,
    octet_length,
    regexp_replace,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from stridesieve.functions.binding import let

CORRUPT_RECORD_COLUMN = "_defect"

_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}
_STRING_PREFIX = "s"
_NUMBER_PREFIX = "n"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_INTEGER = rf"\A{_NUMBER_PREFIX}-?\d++\z"
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?![ \t]*:)"
_NEXT_NUMBER = rf'\G((?:[^"\d\\-]++|"{_STRING_BODY}")*+)({_NUMBER})'
# Strings that from_json may have reformatted: a float, a negative zero or an array with numbers.
_MAYBE_REFORMATTED = r'\A(?:-?\d++\.\d++(?:E-?\d++)?\z|0\z|"|\[)'
_OPENS_OBJECT_WITHOUT_INFINITY = rf'\A[ \t]*+\{{(?:[^"I]++|"{_STRING_BODY}")*+\z'


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces and tabs."""
    return ~(line.startswith("{") | line.rlike(r"[^ \t]"))


def parse_record(line: Column, types: Mapping[str, str]) -> Column:
    """Parse a line into a struct of typed top-level fields plus ``CORRUPT_RECORD_COLUMN``.

    A line that isn't exactly one JSON object yields nulls and is flagged ``malformed``. A value that
    can't be cast to its Spark type nulls only that field and flags the record ``wrong_type``.

    Nearly all lines take the fast path, a single ``from_json`` call. The strict parser is the
    fallback for lines that it rejects or may have reformatted, and for lines with content after
    their first closing brace.
    """

    def build_record(tokens: Column) -> Column:
        values, has_type_mismatch = [], lit(False)
        for name, spark_type in types.items():
            token = tokens[_STRING_PREFIX + name]
            value = _cast_token(token, spark_type)
            values.append(value.alias(name))
            if spark_type != "string":
                has_type_mismatch |= isnotnull(token) & isnull(value)
        error = when(isnull(tokens), "malformed").when(has_type_mismatch, "wrong_type")
        return struct(*values, error.alias(CORRUPT_RECORD_COLUMN))

    def apply_strict_fallback(parsed: Column) -> Column:
        use_fast_path = isnotnull(parsed) & isnull(parsed[CORRUPT_RECORD_COLUMN])
        for text in (
            parsed[name] for name, dtype in types.items() if dtype == "string"
        ):
            maybe_reformatted = (text < "\\") & text.rlike(_MAYBE_REFORMATTED)
            use_fast_path &= ~maybe_reformatted.eqNullSafe(True)
        return when(use_fast_path, parsed).otherwise(
            let(extract_tokens(line, types), build_record)
        )

    schema = ", ".join(
        f"`{name}` {dtype}"
        for name, dtype in {**types, CORRUPT_RECORD_COLUMN: "string"}.items()
    )
    up_to_brace = substring_index(line, "}", 1)
    ends_at_first_brace = octet_length(up_to_brace) + 1 == octet_length(line)
    finite_only_options = _OPTIONS | {"allowNonNumericNumbers": "false"}
    parsed = from_json(when(ends_at_first_brace, line), schema, finite_only_options)
    return let(parsed, apply_strict_fallback)


def extract_tokens(line: Column, fields: Iterable[str] | None = None) -> Column:
    """Extract tokens for the given top-level fields (default: all), keyed by prefixed name.

    Returns null unless the line is a single JSON object. The line is parsed as the first element of
    an array that ends in an unprefixed sentinel. The parser reaches the sentinel as the second
    element only if the line is exactly one value.
    """

    def unwrap_if_valid(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = isnull(parsed[CORRUPT_RECORD_COLUMN]) & isnotnull(
            get(items, 1)["end"]
        )
        return when(is_valid, get(items, 0))

    if fields is None:
        element_type = "map<string, string>"
    else:
        names = ["end", *(_STRING_PREFIX + name for name in fields)]
        element_type = (
            "struct<" + ", ".join(f"`{name}`: string" for name in names) + ">"
        )
    prefixed = regexp_replace(line, f'"({_STRING_BODY}")', f'"{_STRING_PREFIX}$1')
    prefixed = regexp_replace(prefixed, _NEXT_NUMBER, f'$1"{_NUMBER_PREFIX}$2"')
    wrapped = concat(lit('{"items": ['), prefixed, lit(', {"end": ""}]}'))
    candidate = when(line.rlike(_OPENS_OBJECT_WITHOUT_INFINITY), wrapped)
    schema = f"items array<{element_type}>, {CORRUPT_RECORD_COLUMN} string"
    return let(from_json(candidate, schema, _OPTIONS), unwrap_if_valid)


def field_names(line: Column) -> Column:
    """Return a line's top-level field names, or null if it is not a single JSON object."""
    return transform(map_keys(extract_tokens(line)), unmark)


def get_value_at_path(tokens: Column, path: Sequence[str], spark_type: str) -> Column:
    """Return the value at ``path`` in :func:`extract_tokens` output; null if absent or mistyped."""
    token = tokens[_STRING_PREFIX + path[0]]
    for name in path[1:]:
        nested_json = when(token.startswith("{"), token)
        token = from_json(nested_json, f"`{_STRING_PREFIX}{name}` string")[
            _STRING_PREFIX + name
        ]
    return _cast_token(token, spark_type)


def unmark(marked: Column) -> Column:
    """Strip the type prefix from a field name or string token."""
    return substr(marked, lit(len(_STRING_PREFIX) + 1))


def json_type(token: Column) -> Column:
    """Return a token's JSON type: null, string, object, array, boolean, integer or float."""
    return (
        when(token.isNull(), "null")
        .when(token.startswith(_STRING_PREFIX), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .when(token.rlike(_INTEGER), "integer")
        .otherwise("float")
    )


def _cast_token(token: Column, spark_type: str) -> Column:
    """Cast a token to a string, number, boolean or string array; return null on a type mismatch.

    Any value can be cast to a string, as its JSON text. The parser returns NaN quoted but without
    a type prefix.
    """
    if spark_type == "string":
        prefix_pattern = (
            f'("){_STRING_PREFIX}({_STRING_BODY}")|"{_NUMBER_PREFIX}?([^"]*+)"'
        )
        json_text = regexp_replace(token, prefix_pattern, "$1$2$3")
        has_prefix = token.substr(1, 1).isin(_STRING_PREFIX, _NUMBER_PREFIX)
        return when(has_prefix, unmark(token)).otherwise(json_text)
    if spark_type == "boolean":
        return when(token.isin("true", "false"), token == "true")
    if spark_type == "array<string>":
        items = from_json(when(token.startswith("["), token), spark_type)
        all_strings = forall(items, lambda item: item.startswith(_STRING_PREFIX))
        return when(all_strings, transform(items, unmark))
    return btrim(token, lit(f'"{_NUMBER_PREFIX}')).try_cast(spark_type)
