"""Concatenate each key's lists in arrival order.

The operators take *partial results*: rows with a key, a position, a list and any number of totals.
Aggregating a block produces another partial result, so a long list is assembled from its blocks,
each sorted by a separate task or retained from an earlier micro-batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.hot_keys import HotKeys, block_start_offset
from tallyline.schemas import POSITION_COLUMNS


def concat_in_order(
    items_col: str, order_cols: Sequence[str] = POSITION_COLUMNS
) -> Column:
    """Return an aggregate that concatenates a group's lists, sorted by ``order_cols``.

    The ordering must have no ties. Null lists are skipped.
    """
    entry = F.when(F.col(items_col).isNotNull(), F.struct(*order_cols, items_col))
    return F.flatten(F.sort_array(F.collect_list(entry))[items_col])


@dataclass(frozen=True)
class OrderedLists:
    """An ordered list aggregation, defined by a key column, a list column and columns to sum."""

    key: str
    items: str
    totals: Sequence[str] = ()

    def per_block(self, partials_df: DataFrame, block_bits: int) -> DataFrame:
        """Aggregate to one row per key and block, at the block's start offset. Supports streaming."""
        start_offset = block_start_offset(block_bits).alias("record_offset")
        return partials_df.groupBy(self.key, "partition_no", start_offset).agg(
            *self._aggregates()
        )

    def per_key(
        self, partials_df: DataFrame, hot_keys: HotKeys | None = None
    ) -> DataFrame:
        """Aggregate to one row per key with its complete list.

        Hot keys are pre-aggregated by block, so the final task only copies the bytes of its output
        row. That row is subject to Spark's 2 GB limit.
        """
        partials_df = partials_df.select(
            self.key, *POSITION_COLUMNS, *self.totals, self.items
        )
        if hot_keys is not None:
            blocks_df = self.per_block(
                partials_df.filter(hot_keys.is_hot), hot_keys.block_bits
            )
            partials_df = partials_df.filter(~hot_keys.is_hot).unionByName(blocks_df)
        return partials_df.groupBy(self.key).agg(*self._aggregates())

    def _aggregates(self) -> list[Column]:
        sums = [F.sum(name).alias(name) for name in self.totals]
        return [*sums, concat_in_order(self.items).alias(self.items)]
