"""Best-selling movies by week and by sliding 24-hour window, with ties broken by ascending title."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.local_time import week_start
from tallyline.operators.ranking import top_n_per_group
from tallyline.plans.tickets.records import valid_sales
from tallyline.plans.tickets.waiting import stream_typed_events
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.sources.files import read_table, stream_table
from tallyline.sources.registry import Registry
from tallyline.streaming.job import StreamJob
from tallyline.streaming.merge import start_merge

_CHART_ENTRY_COLUMNS = ("rank_no", "movie_title", "tickets")


def weekly_chart(sales: DataFrame, size: int = 10) -> DataFrame:
    """Return the top titles of each week, with their previous week's rank and running total.

    To avoid sorting an entire week, a top title's previous rank is computed by counting the titles
    that ranked at or above it in that week.
    """
    weekly_totals = sales.groupBy(week_start("record_time"), "movie_title").agg(
        F.sum("ticket_count").alias("tickets")
    )
    # After aggregation, each title has at most one row per calendar week.
    title_window = Window.partitionBy("movie_title").orderBy(F.unix_date("week_start"))
    with_history = weekly_totals.withColumns(
        {
            "tickets_before": F.max("tickets").over(title_window.rangeBetween(-7, -7)),
            "tickets_to_date": F.sum("tickets").over(title_window),
        }
    )
    chart = _rank_top_titles(with_history, "week_start", size)

    # Titles with no sales in the previous week are compared within their own week. Every chart row
    # then matches at least itself, so an inner join, which can broadcast the chart, drops none.
    has_previous_sales = F.col("tickets_before").isNotNull()
    week = F.when(has_previous_sales, F.date_sub("week_start", 7)).otherwise(
        F.col("week_start")
    )
    tickets = F.coalesce("tickets_before", "tickets")
    ranks_at_or_above = (F.col("rival_tickets") > tickets) | (
        (F.col("rival_tickets") == tickets) & (F.col("rival") <= F.col("movie_title"))
    )
    competitors = weekly_totals.toDF("rival_week", "rival", "rival_tickets")
    # The chart is safe to broadcast: it has at most `size` rows per calendar week.
    return (
        competitors.join(
            F.broadcast(chart), (F.col("rival_week") == week) & ranks_at_or_above
        )
        .groupBy(*chart.columns)
        .agg(
            F.when(has_previous_sales, F.count("*").cast("int")).alias("previous_rank")
        )
        .select("week_start", *_CHART_ENTRY_COLUMNS, "previous_rank", "tickets_to_date")
    )


def start_trending_board(
    job: StreamJob,
    events: DataFrame,
    length: str = "24 hours",
    slide: str = "6 hours",
    size: int = 3,
    schemas: Registry | None = None,
) -> KeyedTable:
    """Maintain a leaderboard of the best-selling titles in each sliding window of record time.

    Totals only increase, so a title can enter a leaderboard only in a micro-batch that updates its
    total. The stored leaderboard and the updated totals are therefore enough to re-rank a window.
    If ``schemas`` is given, events may also be Avro frames; those with an unknown schema are
    buffered until it is available.
    """
    window_start = F.window("record_time", length, slide)["start"].alias("window_start")
    totals = (
        valid_sales(stream_typed_events(job, events, schemas))
        .select(window_start, "movie_title", "ticket_count")
        .groupBy("window_start", "movie_title")
        .agg(F.sum("ticket_count").alias("tickets"))
    )
    table_schema = (
        totals.withColumn("rank_no", F.lit(1))
        .select("window_start", *_CHART_ENTRY_COLUMNS)
        .schema
    )
    leaderboard = job.table(
        "board", table_schema, ["window_start", "rank_no"], group=["window_start"]
    )

    def merge_rankings(stored: DataFrame, updates: DataFrame, _: int) -> DataFrame:
        candidates = stored.unionByName(updates).groupBy("window_start", "movie_title")
        latest_totals = candidates.agg(F.max("tickets").alias("tickets"))
        return _rank_top_titles(latest_totals, "window_start", size)

    def rank_batch(batch: DataFrame) -> DataFrame:
        return _rank_top_titles(batch, "window_start", size)

    start_merge(job, "board", leaderboard, totals, rank_batch, merge_rankings)
    return leaderboard


def _rank_top_titles(totals: DataFrame, period_col: str, size: int) -> DataFrame:
    return top_n_per_group(
        totals, [period_col], [F.desc("tickets"), F.asc("movie_title")], size
    )


def ticket_weekly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling movies of each week.

    One row per week (starting Monday) and rank, with the title's running total and its rank among
    all titles in the previous week. The previous rank is null if it had no sales that week.
    """
    return weekly_chart(valid_sales(read_table(spark, data_dir, "ticket_events")))


def ticket_trending_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling movies in each 24-hour window, sliding every six hours.

    One row per record-time window and rank. Late sales still update their windows' leaderboards.
    """
    with StreamJob.one_off(spark, "ticket-trending") as job:
        leaderboard = start_trending_board(
            job, stream_table(spark, data_dir, "ticket_events")
        )
    return leaderboard.read()
