"""Exact medians per key. The median of n values is defined as the value at rank ceil(n / 2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.storage import materialise

_SKETCH_ACCURACY = 10_000
_MEDIAN_QUANTILE_BOUNDS = [0.5 - 3 / _SKETCH_ACCURACY, 0.5 + 3 / _SKETCH_ACCURACY]


def with_median_by_sorting(
    rows: DataFrame, key: str, value: str, median: str
) -> DataFrame:
    """Add the per-key ``median`` of ``value`` and ``row_count``, for keys that fit in one task.

    Repeated calls with the same key share one shuffle.
    """
    ordered_window = Window.partitionBy(key).orderBy(value)
    key_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = rows.withColumns(
        {
            "_place": F.row_number().over(ordered_window),
            "row_count": F.count("*").over(key_window),
        }
    )
    median_value = F.when(
        F.col("_place") == F.ceil(F.col("row_count") / 2), F.col(value)
    )
    return ranked_df.withColumn(median, F.max(median_value).over(key_window)).drop(
        "_place"
    )


def with_median_by_bracketing(
    rows: DataFrame, key: str, value: str, median: str
) -> DataFrame:
    """Add the per-key ``median`` of ``value`` and ``row_count``, for a small number of hot keys.

    The rows are scanned three times but never shuffled. A quantile sketch with bounded rank error
    gives tight bounds on the median. Rows outside the bounds are only counted, and the distinct
    values within them are sorted.
    """
    as_double = F.col(value).cast("double")
    bounds = F.percentile_approx(as_double, _MEDIAN_QUANTILE_BOUNDS, _SKETCH_ACCURACY)
    bounds_df = materialise(
        rows.groupBy(key).agg(bounds.alias("bracket")), "median-brackets"
    )

    side = (
        F.when(as_double < F.col("bracket")[0], -1)
        .when(as_double > F.col("bracket")[1], 1)
        .otherwise(0)
    )
    histogram_df = (
        rows.join(bounds_df, key)
        .groupBy(
            key, side.alias("side"), F.when(side == 0, F.col(value)).alias("candidate")
        )
        .count()
    )
    key_window = Window.partitionBy(key)
    cumulative_df = histogram_df.withColumns(
        {
            "reached": F.sum("count").over(key_window.orderBy("side", "candidate")),
            "row_count": F.sum("count").over(key_window),
        }
    )
    sketch_error = F.raise_error(F.lit("The quantile sketch exceeded its error bound."))
    medians_df = (
        cumulative_df.filter(2 * F.col("reached") >= F.col("row_count"))
        .groupBy(key, "row_count")
        .agg(F.coalesce(F.min_by("candidate", "reached"), sketch_error).alias(median))
    )
    return rows.drop("row_count").join(materialise(medians_df, "medians"), key)
