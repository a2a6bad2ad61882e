"""Attach group-level aggregates to each row, using salting to handle skewed groups."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.session import get_shuffle_partitions

_SALT = "_salt"


def with_group_totals(
    df: DataFrame, group_col: str, member_col: str, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add ``aggregates`` per ``group_col`` to each row. ``member_col`` should vary within a group.

    A window would move a whole group into one task, and so would a plain join, because Spark does
    not split a skewed join fed by an aggregation. Rows are therefore salted by ``member_col``, and
    each group's aggregates are replicated only for the salt values present in that group.
    """
    salted_df = df.withColumn(
        _SALT, F.xxhash64(member_col) % get_shuffle_partitions(df.sparkSession)
    )
    totals_df = salted_df.groupBy(group_col).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        F.explode(F.collect_set(_SALT)).alias(_SALT),
    )
    return salted_df.join(totals_df, [group_col, _SALT]).select(
        *df.columns, *aggregates
    )
