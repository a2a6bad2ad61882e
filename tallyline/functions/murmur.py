"""32-bit MurmurHash2, which Kafka producers use to assign keys to partitions.

Spark's built-in ``hash`` is MurmurHash3. All values here stay below 2 ** 32, and their products
below 2 ** 63, so nothing overflows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Kafka producer's seed and the MurmurHash2 multiplication constant.
PRODUCER_SEED = 0x9747B28C
_MULTIPLIER = 0x5BD1E995


def murmur2(data: Column, seed: int = PRODUCER_SEED) -> Column:
    """Return the hash of a binary value as an unsigned integer, or null for null input."""
    size = F.length(data)

    def hex_to_long(hex_digits: Column) -> Column:
        return F.conv(hex_digits, 16, 10).cast("bigint")

    def mix_word(state: Column, scaled_word: Column) -> Column:
        return _multiply_uint32(state).bitwiseXOR(
            _multiply_uint32(_xor_shift(scaled_word, 24))
        )

    def mix_tail(state: Column) -> Column:
        reversed_tail = F.concat(
            *(F.substring(data, -position, 1) for position in (1, 2, 3))
        )
        tail = hex_to_long(F.hex(F.substr(reversed_tail, F.lit(1), size % 4)))
        return F.when(size % 4 > 0, _multiply_uint32(state.bitwiseXOR(tail))).otherwise(
            state
        )

    word_starts = F.when(size >= 4, F.sequence(F.lit(1), size - 3, F.lit(4))).otherwise(
        F.array()
    )
    words = F.transform(
        word_starts, lambda start: hex_to_long(F.hex(F.substr(data, start, F.lit(4))))
    )
    scaled_words = F.transform(
        words, lambda word: _multiply_uint32(_reverse_bytes(word))
    )
    mixed = F.aggregate(
        scaled_words, size.cast("bigint").bitwiseXOR(seed), mix_word, mix_tail
    )
    # Bind the value to a lambda argument so it is evaluated once rather than once per reference.
    return F.transform(
        F.array(mixed),
        lambda state: _xor_shift(_multiply_uint32(_xor_shift(state, 13)), 15),
    )[0]


def _reverse_bytes(word: Column) -> Column:
    """Reverse the byte order of a 32-bit integer."""
    shifts = range(0, 32, 8)
    return sum(
        F.shiftleft(F.shiftright(word, shift).bitwiseAND(0xFF), 24 - shift)
        for shift in shifts
    )


def _multiply_uint32(value: Column) -> Column:
    return (value * _MULTIPLIER).bitwiseAND(0xFFFFFFFF)


def _xor_shift(value: Column, shift: int) -> Column:
    return value.bitwiseXOR(F.shiftright(value, shift))
