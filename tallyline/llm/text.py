"""Column expressions for splitting text into words, shingles and lines.

Whitespace means the six ASCII characters that ``\\s`` matches in Spark: space, tab, line feed,
vertical tab, form feed and carriage return. Null text is treated as an empty string.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression at every reference inside a lambda, which makes iterating over
    a text's words quadratic. Binding it to a lambda argument turns each reference into a lookup.
    """
    return F.transform(F.array(value), func)[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 to ``count``, exclusive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def words(text: Column | str) -> Column:
    """Split text into whitespace-delimited words."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(r"\S+"), 0)


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds. Empty text yields a single empty line."""
    return F.split(null_to_empty(text), "\n")


def word_window(all_words: Column, start: Column, length: int) -> Column:
    """Join up to ``length`` words with spaces, beginning at index ``start``."""
    return F.concat_ws(
        " ", *(F.get(all_words, start + offset) for offset in range(length))
    )


def shingle_hashes(text: Column | str, length: int) -> Column:
    """Hash every ``length``-word shingle with XXH64 (seed 42), preserving order and duplicates.

    Text with fewer words yields a single shingle, and text with no words yields none.
    """

    def hash_shingles(all_words: Column) -> Column:
        word_count = F.size(all_words)
        starts = index_range(
            F.greatest(word_count - length + 1, F.least(word_count, F.lit(1)))
        )
        return F.transform(
            starts, lambda start: F.xxhash64(word_window(all_words, start, length))
        )

    return bind_once(words(text), hash_shingles)
