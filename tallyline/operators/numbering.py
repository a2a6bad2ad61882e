"""Distributed row numbering in arrival order for a small number of large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.hot_keys import block_start_offset

# The block size matches the number of bits in a Spark bitmap.
_BLOCK_BITS = 15


def deduplicate_and_number(
    records_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate records by position and add ``place``, the 1-based row number within the group.

    The records are shuffled once, by block. A first pass reads only the group and position columns
    and counts each block's distinct offsets in a bitmap, to find how many records precede a block.
    """
    block_cols = [*group_cols, "partition_no", "_block"]
    blocked_df = records_df.withColumn("_block", block_start_offset(_BLOCK_BITS))
    offset_bitmap = F.bitmap_construct_agg(F.col("record_offset") - F.col("_block"))
    block_sizes_df = blocked_df.groupBy(*block_cols).agg(
        F.bitmap_count(offset_bitmap).alias("_size")
    )
    running_count = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("partition_no", "_block")
    )
    seeds_df = block_sizes_df.select(
        *block_cols, (running_count - F.col("_size")).alias("_before")
    )

    # A seed row has a null offset, so it sorts first in its block and takes rank 1.
    block_window = Window.partitionBy(*block_cols).orderBy("record_offset")
    offset = F.col("record_offset")
    previous_offset = F.lag("record_offset").over(block_window)
    ranked_df = blocked_df.unionByName(seeds_df, allowMissingColumns=True).withColumns(
        {
            "place": F.max("_before").over(block_window)
            + F.dense_rank().over(block_window)
            - 1,
            "_is_first": offset.isNotNull() & ~offset.eqNullSafe(previous_offset),
        }
    )
    return ranked_df.filter("_is_first").select(*records_df.columns, "place")
