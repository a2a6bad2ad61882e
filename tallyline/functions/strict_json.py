"""Strict, lossless parsing of JSON objects using built-in Spark functions.

On its own ``from_json`` is too permissive for monetary data: it ignores trailing content, parses
``"12,50"`` as 1250, converts numbers through a double when reading them as strings, and does not
distinguish ``5`` from ``"5"``. To avoid this, a single ``regexp_replace`` first rewrites every
string and number as a *token*, a string holding the original text and a type marker:

    "abc"  ->  "|abc"          12.50  ->  "12.50|"

Any other value is its own token (``true``, ``{...}``, ``[...]``), and JSON null maps to SQL null.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions.money import parse_money

_TYPE_MARKER = "|"
# A number as defined by the JSON grammar.
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_STRING_OR_NUMBER = rf'(?s)"((?:[^"\\]++|\\.)*+)(?:"|\\?\z)|({_NUMBER})(?!\s*+:)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxNestingDepth": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}
# The parser also rejects field names over 50,000 characters, and that limit is not configurable.
# The pattern captures any string except a well-formed field name over 8,000 characters.
_MAX_FIELD_NAME_LENGTH = 50_000
_STRING_UNLESS_LONG_NAME = (
    r'(?s)"(?:(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4}){8001,}+"(?=\s*+:)'
    r'|((?:[^"\\]++|\\.)*+)(?:"|\\?\z))'
)


def parse(text: Column, field_names: Iterable[str] | None = None) -> Column:
    """Parse ``text`` for :func:`extract_single_object`, selecting ``field_names`` (default: all).

    The text is parsed as the first element of an array whose second element is a sentinel. Input
    cannot spoof the sentinel, because all of its field names are rewritten as tokens. Store the
    result in its own column, or Spark will parse the text again for every reference.
    """
    if field_names is None:
        object_type = "map<string, string>"
    else:
        fields_ddl = ", ".join(
            f"`{_TYPE_MARKER}{name}`: string" for name in field_names
        )
        object_type = f"struct<{fields_ddl}, end: string>"
    # Explicitly selected fields never have oversized names, so those names are safe to blank out.
    sanitised = F.regexp_replace(text, _STRING_UNLESS_LONG_NAME, '"$1"')
    text = F.when(F.octet_length(text) > _MAX_FIELD_NAME_LENGTH, sanitised).otherwise(
        text
    )
    tokens = F.regexp_replace(text, _STRING_OR_NUMBER, f'"$2{_TYPE_MARKER}$1"')
    return F.from_json(
        F.concat(F.lit('{"items":['), tokens, F.lit(',{"end":""}]}')),
        f"items array<{object_type}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )


def extract_single_object(parsed: Column) -> Column:
    """Return the parsed object's tokens, or null unless the input was exactly one JSON object."""
    items = parsed["items"]
    return F.when(
        parsed["corrupt"].isNull() & F.get(items, 1)["end"].isNotNull(), F.get(items, 0)
    )


def get_field_token(tokens: Column, field_name: str) -> Column:
    """Return the token of a field selected in :func:`parse`. Duplicate keys use the last value."""
    return tokens[_TYPE_MARKER + field_name]


def get_field_types(tokens: Column) -> Column:
    """Return ``(field_name, json_type)`` for each field. Duplicate keys use the last value."""
    reversed_keys = F.reverse(F.map_keys(tokens))
    deduped_entries = F.filter(
        F.reverse(F.map_entries(tokens)),
        lambda entry, index: F.array_position(reversed_keys, entry["key"]) == index + 1,
    )
    return F.transform(
        deduped_entries,
        lambda entry: F.struct(
            as_string(entry["key"]).alias("field_name"),
            _json_type(entry["value"]).alias("json_type"),
        ),
    )


def as_string(token: Column) -> Column:
    """Return the value of a string token, or null for other types."""
    return F.when(token.startswith(_TYPE_MARKER), F.substr(token, F.lit(2)))


def as_integer(token: Column) -> Column:
    """Parse a 64-bit JSON integer. Return null for anything else, such as ``1.0`` or ``"1"``."""
    return F.substring_index(token, _TYPE_MARKER, 1).try_cast("bigint")


def as_money(token: Column) -> Column:
    """Parse an amount from a number or numeric string token. Return null for anything else."""
    amount_pattern = rf"\A{_NUMBER}|(?<=\A[{_TYPE_MARKER}]){_NUMBER}\z"
    return parse_money(F.regexp_extract(token, amount_pattern, 0))


def string_literal(text: Column) -> Column:
    """Serialise ``text`` as a quoted and escaped JSON string, or as ``null`` if it is null."""
    escaped = F.btrim(F.to_json(F.array(text)), F.lit("[]"))
    return F.when(~text.rlike(r'["\\\x00-\x1f]'), quote_string(text)).otherwise(escaped)


def quote_string(text: Column) -> Column:
    """Quote ``text`` as a JSON string, assuming it needs no escaping."""
    quote = F.lit('"')
    return F.concat(quote, text, quote)


def _json_type(token: Column) -> Column:
    return (
        F.when(token.isNull(), "null")
        .when(token.startswith(_TYPE_MARKER), "string")
        .when(token.endswith(_TYPE_MARKER), "number")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .otherwise("boolean")
    )
