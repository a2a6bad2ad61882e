"""Running totals, maxima and previous values per key in arrival order.

A window partitioned by key sorts all of a key's rows in one task, so only non-hot keys are handled
that way. A hot key is split into blocks, and each block is aggregated to one row. Those rows give
the cumulative value of all preceding blocks, which is prepended to each block as a *seed row*. One
window over (key, block) then handles all keys with a single shuffle of the data.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.hot_keys import HotKeys
from tallyline.schemas import POSITION_COLUMNS, position

_BLOCK = "_block"


@dataclass(frozen=True)
class Measure:
    """A value and its associative aggregation, in both window and group-by form."""

    value: Column
    over_window: Callable[[str], Column]
    over_group: Callable[[str], Column]


def total(value: Column) -> Measure:
    """Return a measure for the sum of ``value``."""
    return Measure(value, F.sum, F.sum)


def count() -> Measure:
    """Return a measure for the row count."""
    return total(F.lit(1))


def max_measure(value: Column) -> Measure:
    """Return a measure for the maximum of ``value``."""
    return Measure(value, F.max, F.max)


def last(value: Column) -> Measure:
    """Return a measure for the last ``value`` in arrival order, even if it is null."""
    return Measure(value, F.last, lambda name: F.max_by(name, position()))


def with_running_measures(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Add each measure over the key's rows up to and including the current row."""
    return _with_measures(df, keys, measures, hot_keys, Window.currentRow)


def with_preceding_measures(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Add each measure over the key's rows before the current row; null on a key's first row."""
    return _with_measures(df, keys, measures, hot_keys, -1)


def _with_measures(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    hot_keys: HotKeys | None,
    frame_end: int,
) -> DataFrame:
    def accumulate(
        input_df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        end: int,
    ):
        window = Window.partitionBy(*group_cols).orderBy(*order_cols)
        running_window = window.rowsBetween(Window.unboundedPreceding, end)
        return input_df.withColumns(
            {
                name: measure.over_window(name).over(running_window)
                for name, measure in measures.items()
            }
        )

    values_df = df.withColumns(
        {name: measure.value for name, measure in measures.items()}
    )
    if hot_keys is None:
        return accumulate(values_df, keys, POSITION_COLUMNS, frame_end)

    blocked_df = values_df.withColumn(_BLOCK, hot_keys.block())
    block_aggregates_df = (
        blocked_df.filter(hot_keys.is_hot)
        .groupBy(*keys, _BLOCK)
        .agg(
            *(
                measure.over_group(name).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    seeds_df = accumulate(block_aggregates_df, keys, [_BLOCK], -1)

    # A seed row's null offset sorts it first in its block and distinguishes it from the records.
    seeded_df = blocked_df.unionByName(seeds_df, allowMissingColumns=True)
    accumulated_df = accumulate(seeded_df, [*keys, _BLOCK], POSITION_COLUMNS, frame_end)
    return accumulated_df.filter(F.col("record_offset").isNotNull()).drop(_BLOCK)
