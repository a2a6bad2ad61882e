"""Encode Avro frames and parse their headers using built-in Spark functions.

A *frame* is the magic byte 0, a 4-byte big-endian schema ID, and one Avro binary-encoded record.
This module does not require the optional spark-avro package.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_BYTES = 5

_MAX_VARINT_BYTES = 10


def extract_schema_id(frame: Column) -> Column:
    """Return the schema ID from the frame header, or null if the header is missing or invalid."""
    has_header = (F.length(frame) >= HEADER_BYTES) & (
        F.substring(frame, 1, 1) == F.lit(b"\x00")
    )
    return F.when(
        has_header, F.conv(F.hex(F.substring(frame, 2, 4)), 16, 10).cast("bigint")
    )


def encode_frame(schema_id: int, *fields: Column) -> Column:
    """Build a frame from already encoded ``fields``, which must be in schema order."""
    return F.concat(F.lit(b"\x00" + schema_id.to_bytes(4, "big")), *fields)


def encode_long(number: Column) -> Column:
    """Encode an Avro ``int`` or ``long``."""
    return F.unhex(_encode_varint_hex(number))


def encode_string(text: Column) -> Column:
    """Encode an Avro ``string``."""
    return F.concat(encode_long(F.octet_length(text)), text.cast("binary"))


def encode_string_items(strings: Column) -> Column:
    """Encode non-null strings as concatenated items for :func:`encode_array`."""
    return concat_binary(F.transform(strings, encode_string))


def concat_binary(chunks: Column) -> Column:
    """Concatenate an array of binary values.

    Spark can only join strings in linear time. Its casts between binary and string are lossless.
    """
    return F.array_join(chunks.cast("array<string>"), "").cast("binary")


def encode_array(count: Column, items: Column) -> Column:
    """Encode an Avro array of ``count`` items as one block (omitted if empty) and a terminator."""
    block = F.when(count > 0, F.concat(encode_long(count), items)).otherwise(F.lit(b""))
    return F.concat(block, F.lit(b"\x00"))


def _encode_varint_hex(number: Column) -> Column:
    """Encode a zigzag varint as hex, with seven bits per byte, least significant group first."""
    number = number.cast("bigint")
    zigzag = F.shiftleft(number, 1).bitwiseXOR(F.shiftright(number, 63))

    def byte_to_hex(value: Column) -> Column:
        return F.lpad(F.hex(value), 2, "0")

    def encode_byte(index: Column) -> Column:
        remaining = F.call_function("shiftrightunsigned", zigzag, index * 7)
        continuation_bit = F.when(
            F.shiftrightunsigned(remaining, 7) != 0, 0x80
        ).otherwise(0)
        return F.when(
            remaining != 0, byte_to_hex(remaining.bitwiseAND(0x7F) + continuation_bit)
        )

    hex_bytes = F.transform(
        F.sequence(F.lit(0), F.lit(_MAX_VARINT_BYTES - 1)), encode_byte
    )
    return F.when(zigzag.between(0, 0x7F), byte_to_hex(zigzag)).otherwise(
        F.array_join(hex_bytes, "")
    )
