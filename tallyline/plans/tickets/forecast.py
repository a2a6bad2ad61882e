"""Forecast next week's ticket sales per movie."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.local_time import local_time_literal, micros_between
from tallyline.plans.tickets.records import valid_sales
from tallyline.sources.files import read_table
from tallyline.storage import materialise

DEFAULT_CUTOFF = datetime(2025, 6, 23)

_MICROS_PER_WEEK = 7 * 86_400 * 1_000_000
# Weights for lags of 1, 2 and 3 weeks in a title's sales level (a weighted moving average).
_LEVEL_WEIGHTS = (0.7, 0.2, 0.1)
# Bucket boundaries that define cohorts by sales level and by age in weeks.
_LEVEL_BOUNDS = (3, 10, 30)
_AGE_BOUNDS = (2, 3, 12)
# Number of histogram bins per unit of log(1 + ratio).
_RATIO_STEPS = 50
# Number of recent examples at which a cohort's factor and the naive baseline have equal weight.
_PRIOR_EXAMPLES = 2


def forecast_demand(
    sales: DataFrame, cutoff: datetime = DEFAULT_CUTOFF, half_life_weeks: float = 6
) -> DataFrame:
    """Forecast the week starting at ``cutoff`` for each title with earlier sales, alongside the
    actual ticket counts for that week and the previous one.

    The forecast is the title's recent sales level times a factor fitted per age and level cohort:
    new releases grow, most titles decline and classics stay flat. Each earlier week of a title is
    a training example whose weight halves every ``half_life_weeks``. Cohorts with few examples
    shrink towards last week's sales. Sales from ``cutoff`` onwards only populate ``actual_tickets``.
    """
    week = F.floor(
        micros_between(local_time_literal(cutoff), F.col("record_time"))
        / _MICROS_PER_WEEK
    )
    weekly_sales = sales.groupBy("movie_title", week.alias("week")).agg(
        F.sum("ticket_count").alias("tickets")
    )
    week_entries = F.collect_list(
        F.when(F.col("week") <= 0, F.struct("week", "tickets"))
    )
    title_history = materialise(
        weekly_sales.groupBy("movie_title")
        .agg(
            F.min("week").alias("first_week"),
            F.map_from_entries(week_entries).alias("sold"),
        )
        .filter(F.col("first_week") < 0),
        "weekly-sales",
    )

    # Only the weeks shortly after a sale have a non-zero level to train on.
    max_lag = len(_LEVEL_WEIGHTS)
    following_weeks = F.transform(
        F.map_keys("sold"), lambda w: F.sequence(w + 1, w + max_lag)
    )
    training_weeks = title_history.withColumn(
        "week", F.explode(F.array_distinct(F.flatten(following_weeks)))
    )
    factors = _fit_cohort_factors(
        _build_weekly_features(training_weeks.filter(F.col("week") < 0)),
        half_life_weeks,
    )
    forecast_features = _build_weekly_features(
        title_history.withColumn("week", F.lit(0))
    )
    correction = F.col("trust") * (
        F.col("level") * F.col("factor") - F.col("last_week_tickets")
    )
    forecast = F.col("last_week_tickets") + F.coalesce(correction, F.lit(0.0))
    # Safe to broadcast: the bucket boundaries allow at most 16 cohorts.
    return forecast_features.join(F.broadcast(factors), "cohort", "left").select(
        "movie_title",
        "last_week_tickets",
        "actual_tickets",
        forecast.alias("forecast_tickets"),
    )


def _build_weekly_features(title_weeks: DataFrame) -> DataFrame:
    """Build each title's features as of the start of ``week``, with that week's actual sales."""

    def lagged_tickets(lag: int) -> Column:
        return F.coalesce(F.try_element_at("sold", F.col("week") - lag), F.lit(0))

    def bucketise(value: Column, bounds: tuple[int, ...]) -> Column:
        return sum((value >= bound).cast("int") for bound in bounds)

    level = sum(
        weight * lagged_tickets(lag)
        for lag, weight in enumerate(_LEVEL_WEIGHTS, start=1)
    )
    age = F.col("week") - F.col("first_week")
    cohort = F.array(bucketise(level, _LEVEL_BOUNDS), bucketise(age, _AGE_BOUNDS))
    return title_weeks.select(
        "movie_title",
        "week",
        level.alias("level"),
        cohort.alias("cohort"),
        lagged_tickets(1).alias("last_week_tickets"),
        lagged_tickets(0).alias("actual_tickets"),
    )


def _fit_cohort_factors(examples: DataFrame, half_life_weeks: float) -> DataFrame:
    """Fit the factor that minimises absolute error per cohort: the level-weighted median ratio.

    The median is estimated from a log-scale histogram, whose size does not grow with the data.
    """
    ratio = F.col("actual_tickets") / F.col("level")
    decay_weight = F.pow(2.0, (F.col("week") + 1) / half_life_weeks)
    histogram = (
        examples.filter(F.col("level") > 0)
        .groupBy("cohort", F.ceil(F.log1p(ratio) * _RATIO_STEPS).alias("step"))
        .agg(
            F.sum("level").alias("level"),
            F.sum("actual_tickets").alias("actual_tickets"),
            F.sum(decay_weight * F.col("level")).alias("mass"),
            F.sum(decay_weight).alias("examples"),
        )
    )
    cohort_window = Window.partitionBy("cohort")
    reaches_median = 2 * F.sum("mass").over(cohort_window.orderBy("step")) >= F.sum(
        "mass"
    ).over(cohort_window)
    examples = F.sum("examples").over(cohort_window)
    credibility_weight = examples / (examples + _PRIOR_EXAMPLES)
    return (
        histogram.withColumns({"eligible": reaches_median, "trust": credibility_weight})
        .filter("eligible")
        .groupBy("cohort")
        .agg(F.min(ratio).alias("factor"), F.max("trust").alias("trust"))
    )


def ticket_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's forecast and actual sales for the week starting 23 June 2025.

    One row per title with sales before that date, for auditorium planning. The forecast uses only
    earlier sales; ``last_week_tickets`` is the naive baseline to beat.
    """
    return forecast_demand(valid_sales(read_table(spark, data_dir, "ticket_events")))
