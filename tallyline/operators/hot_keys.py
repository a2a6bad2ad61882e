"""Detect hot keys, which have too many rows for one task, so that operators can split them."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.session import get_shuffle_partitions

# Session config keys. A key is hot if it exceeds both the minimum row count and the minimum share
# of all rows. The share defaults to that of one shuffle partition.
MIN_ROWS_SETTING = "spark.tallyline.hotKey.minRows"
MIN_SHARE_SETTING = "spark.tallyline.hotKey.minShare"

DEFAULT_MIN_ROWS = 4096
DEFAULT_BLOCK_BITS = 16

# The sample is sized to contain roughly this many rows of the smallest hot key.
_TARGET_SAMPLE_HITS = 256


@dataclass(frozen=True)
class HotKeys:
    """A predicate matching the rows of hot keys, and the block size used to split them.

    A *block* is a range of ``2 ** block_bits`` offsets in one partition. Positions are unique, so
    this is also the maximum number of records per block. Which keys are classified as hot affects
    only how the work is distributed, never the result.
    """

    is_hot: Column
    block_bits: int = DEFAULT_BLOCK_BITS

    def block(self) -> Column:
        """Return a block ID that sorts in arrival order for hot-key rows, and null otherwise."""
        start_offset = block_start_offset(self.block_bits).alias("start")
        return F.when(self.is_hot, F.struct("partition_no", start_offset))


def block_start_offset(block_bits: int) -> Column:
    """Return the first offset of the block containing the record."""
    return F.shiftleft(F.shiftright("record_offset", block_bits), block_bits)


def find_hot_keys(df: DataFrame, key: str, min_rows: int = 0) -> HotKeys | None:
    """Detect hot keys from estimated row counts, returning ``None`` if there are none.

    Only the key column is read, so pass the DataFrame before decoding or deduplication. Fewer than
    ``1 / share`` keys can exceed a given share, which bounds the data collected to the driver. An
    operator that benefits from splitting only above a certain size can override ``min_rows``.
    """
    conf = df.sparkSession.conf
    min_rows = min_rows or int(conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
    num_partitions = max(get_shuffle_partitions(df.sparkSession), 4)
    min_share = float(conf.get(MIN_SHARE_SETTING, str(1 / num_partitions)))

    total_rows, top_counts = _estimate_top_keys(
        df, key, math.ceil(1 / min_share), min_rows
    )
    threshold = max(min_rows, min_share * total_rows)
    hot_counts = {
        key_hash: count for key_hash, count in top_counts.items() if count > threshold
    }
    if not hot_counts:
        return None

    # Scale blocks with the square root of the largest key's row count to limit their size and number.
    block_size = max(min_rows, 8 * math.isqrt(max(hot_counts.values())))
    return HotKeys(
        F.xxhash64(key).isin(list(hot_counts)), (block_size - 1).bit_length()
    )


def _estimate_top_keys(
    df: DataFrame, key: str, limit: int, min_rows: int
) -> tuple[int, dict[int, int]]:
    """Estimate the total row count and the row counts of the top ``limit`` keys, by key hash."""
    scale_factor = max(min_rows // _TARGET_SAMPLE_HITS, 1)
    sample_df = df.select(F.xxhash64(key).alias("hash")).sample(
        1 / scale_factor, seed=0
    )
    # The rollup's grand total has a null hash and the highest count, so it sorts first.
    counts_df = (
        sample_df.rollup("hash")
        .count()
        .orderBy(F.desc("count"), F.asc_nulls_first("hash"))
    )
    estimates = {
        key_hash: count * scale_factor
        for key_hash, count in counts_df.limit(limit + 1).collect()
    }
    return estimates.pop(None, 0), estimates
