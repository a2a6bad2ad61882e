"""Select the latest or top-N rows per group, reducing the data before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: Column) -> DataFrame:
    """Return the row with the highest ``order_col`` for each key. Supports streaming."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), order_col).alias("newest")
    )
    return latest_df.select(*keys, "newest.*")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based rank in ``rank_no``.

    Spark optimises this pattern into a group limit on both sides of the shuffle (for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so no task sorts a whole group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= limit)
