"""Convert between typed columns and the JSON object in ``record_value`` using a fixed schema.

Nearly all values come from producers that write the fields in the declared order, without
whitespace or escapes. These take the *fast path*: one regular expression validates the value, which
is then split on quotes to extract only the fields a query uses. All other values fall back to the
strict parser, which is several times more expensive. Both paths produce the same result.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions import strict_json
from tallyline.functions.local_time import (
    VALID_LOCAL_TIME_PATTERN,
    format_local_time,
    parse_local_time,
)
from tallyline.functions.money import VALID_MONEY_PATTERN, MONEY, money_text
from tallyline.operators.columns import computed_once

_VALUE_COLUMN = "record_value"


@dataclass(frozen=True)
class FieldType:
    """Parsing and serialisation rules for one type of field.

    Attributes:
        spark_type: The column's Spark data type.
        json_type: The serialised JSON type, ``string`` or ``number``.
        certain: Fast-path regex matching only text that is valid and that casts correctly.
        read: Converts a strict-parser token to the value, or to null on a type mismatch.
        write: Serialises the value as JSON text.
        required: Whether a null or missing field is invalid.
    """

    spark_type: str
    json_type: str
    certain: str
    read: Callable[[Column], Column]
    write: Callable[[Column], Column]
    required: bool = True


OPTIONAL_TEXT = FieldType(
    spark_type="string",
    json_type="string",
    certain=r'[^"\\\x00-\x1f]*',
    read=strict_json.as_string,
    write=strict_json.string_literal,
    required=False,
)
AMOUNT = FieldType(
    spark_type=MONEY.simpleString(),
    json_type="number",
    certain=VALID_MONEY_PATTERN,
    read=strict_json.as_money,
    write=money_text,
)
INTEGER = FieldType(
    spark_type="bigint",
    json_type="number",
    certain=r"(?:0|[1-9]\d{0,17})",
    read=strict_json.as_integer,
    write=lambda number: number.cast("string"),
)
LOCAL_TIME = FieldType(
    spark_type="timestamp_ntz",
    json_type="string",
    certain=VALID_LOCAL_TIME_PATTERN,
    read=lambda token: parse_local_time(strict_json.as_string(token)),
    write=lambda time: strict_json.quote_string(format_local_time(time)),
)


@dataclass(frozen=True)
class Field:
    """A field's JSON name, column name and type, and the rejection reason if it is invalid."""

    name: str
    column: str
    kind: FieldType
    reason: str


def decode(records_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse each field into a column, and add a rejection ``reason`` for malformed values.

    The first matching reason is used: ``null_value``, ``not_object``, an invalid required field,
    then an invalid optional field. Undeclared fields are ignored.
    """
    is_fast_path = F.col("_usual")
    tokens = F.col("_tokens")
    parsed_df = _with_tokens(
        records_df, fields, [field.name for field in fields]
    ).withColumns(
        {
            f.column: f.kind.read(strict_json.get_field_token(tokens, f.name))
            for f in fields
        }
    )

    reason = F.when(is_fast_path, None).when(F.isnull(_VALUE_COLUMN), "null_value")
    reason = reason.when(tokens.isNull(), "not_object")
    for field in sorted(fields, key=lambda field: not field.kind.required):
        is_invalid = F.isnull(field.column)
        if not field.kind.required:
            is_invalid &= strict_json.get_field_token(tokens, field.name).isNotNull()
        reason = reason.when(is_invalid, field.reason)

    columns = [field.column for field in fields]
    validated_df = computed_once(
        parsed_df.withColumn("reason", reason), ["_usual", *columns, "reason"]
    )
    split_df = validated_df.withColumn(
        "_pieces", F.when(is_fast_path, F.split(_VALUE_COLUMN, '"'))
    )
    values = {
        column: F.when(is_fast_path, value).otherwise(F.col(column))
        for column, value in zip(
            columns, _extract_fast_path_values(F.col("_pieces"), fields)
        )
    }
    return split_df.withColumns(values).drop("_usual", "_tokens", "_pieces")


def encode(fields: Sequence[Field]) -> Column:
    """Serialise the fields' columns as a compact JSON object, aliased to ``record_value``."""
    parts = []
    for index, field in enumerate(fields):
        prefix = "," if index else "{"
        parts += [
            F.lit(f'{prefix}"{field.name}":'),
            field.kind.write(F.col(field.column)),
        ]
    return F.concat(*parts, F.lit("}")).alias(_VALUE_COLUMN)


def discover_fields(records_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return a row with ``field_name`` and ``json_type`` per top-level field, declared or not.

    Values that are not exactly one JSON object produce no rows.
    """
    declared = F.array(
        *(F.struct(F.lit(f.name), F.lit(f.kind.json_type)) for f in fields)
    )
    declared = declared.cast("array<struct<field_name: string, json_type: string>>")
    discovered = F.when(F.col("_usual"), declared).otherwise(
        strict_json.get_field_types(F.col("_tokens"))
    )
    return (
        _with_tokens(records_df, fields)
        .select("*", F.inline(discovered))
        .drop("_usual", "_tokens")
    )


def _with_tokens(
    records_df: DataFrame,
    fields: Sequence[Field],
    field_names: Sequence[str] | None = None,
) -> DataFrame:
    """Add the fast-path flag ``_usual``, and the parsed object's ``_tokens`` for other values."""
    field_patterns = []
    for field in fields:
        quote = '"' if field.kind.json_type == "string" else ""
        field_patterns.append(rf'"\Q{field.name}\E":{quote}{field.kind.certain}{quote}')
    value = F.col(_VALUE_COLUMN)
    return (
        records_df.withColumn(
            "_usual", value.rlike(rf"\A\{{{','.join(field_patterns)}\}}\z")
        )
        .withColumn(
            "_tokens", F.when(~F.col("_usual"), strict_json.parse(value, field_names))
        )
        .withColumn("_tokens", strict_json.extract_single_object(F.col("_tokens")))
    )


def _extract_fast_path_values(
    segments: Column, fields: Sequence[Field]
) -> Iterator[Column]:
    """Yield the typed fields of a fast-path value from its quote-delimited ``segments``.

    ``{"a":"x","b":5}`` splits into ``{``, ``a``, ``:``, ``x``, ``,``, ``b`` and ``:5}``.
    """
    name_index = 1
    for field in fields:
        if field.kind.json_type == "string":
            text = segments[name_index + 2]
            name_index += 4
        else:
            number_segment = segments[name_index + 1]
            text = F.substr(
                number_segment, F.lit(2), F.octet_length(number_segment) - 2
            )
            name_index += 2
        yield text.try_cast(field.kind.spark_type)
