"""Join helpers shared by the corpus operators: document keys and salted joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.session import get_shuffle_partitions


def document_key() -> Column:
    """Build a document's join key from its ``doc_id`` and a hash of its ``text``.

    The key is never null and matches itself even if the id is null. The hash only distinguishes
    different texts that share an id. Duplicate rows have the same key.
    """
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it differs from every lowercased column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left join ``df`` to ``lookup``, which must have at most one row per value of ``keys``.

    The join is null-safe, and unmatched rows get nulls. To handle arbitrary key skew, ``df`` is
    salted by the ``salt_by`` column, and each lookup row is replicated only for the salts that
    occur with its key.
    """
    key_col = unique_column_name(df, "_key")
    salt_col = unique_column_name(df, "_salt")
    salt = F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df.sparkSession)))
    salted = df.withColumns({key_col: F.struct(*keys), salt_col: salt})
    keyed_lookup = lookup.withColumn(key_col, F.struct(*keys)).drop(*keys)
    salted_lookup = (
        salted.select(key_col, salt_col).distinct().join(keyed_lookup, key_col)
    )
    return salted.join(salted_lookup, [key_col, salt_col], "left").drop(
        key_col, salt_col
    )
