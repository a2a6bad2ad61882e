"""Movie summary history: a per-sale changelog, monthly snapshots and paginated seat lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.local_time import month_start
from tallyline.operators import running
from tallyline.operators.group_totals import with_group_totals
from tallyline.operators.hot_keys import DEFAULT_BLOCK_BITS
from tallyline.operators.ordered_lists import OrderedLists, concat_in_order
from tallyline.plans.tickets.records import valid_sales
from tallyline.plans.tickets.rollup import find_hot_titles
from tallyline.schemas import POSITION_COLUMNS, position
from tallyline.sources.files import read_table
from tallyline.storage import materialise


def build_changelog(events: DataFrame) -> DataFrame:
    """Return one row per valid event with its title's running total and the seats it appended.

    Repeating the full seat list in every update would make the history quadratic in size.
    """
    measures = {
        "update_no": running.count(),
        "tickets_sold_total": running.total(F.col("ticket_count")),
    }
    updates = running.with_running_measures(
        valid_sales(events), ["movie_title"], measures, find_hot_titles(events)
    )
    return updates.select(
        *POSITION_COLUMNS, "movie_title", *measures, F.col("seats").alias("seats_added")
    )


def seat_pages(events: DataFrame, page_size: int = 1000) -> DataFrame:
    """Split each title's seat list into pages of ``page_size`` seats, numbered from 1.

    Rows and groups are bounded by the page size, so this supports lists too large for one row.
    """
    updates = build_changelog(events).withColumn(
        "sold_before", F.col("tickets_sold_total") - F.size("seats_added")
    )
    first_page = F.expr(f"sold_before div {page_size} + 1")
    last_page = F.expr(f"(tickets_sold_total - 1) div {page_size} + 1")
    # Page boundaries, relative to the sale's first seat.
    page_end = F.col("page_no") * page_size - F.col("sold_before")
    page_start = F.greatest(page_end - page_size, F.lit(0))
    page_seats = F.slice(
        "seats_added", (page_start + 1).cast("int"), (page_end - page_start).cast("int")
    )
    return (
        updates.withColumn("page_no", F.explode(F.sequence(first_page, last_page)))
        .withColumn("seats", page_seats)
        .groupBy("movie_title", "page_no")
        .agg(concat_in_order("seats").alias("seats"))
    )


def build_monthly_snapshots(events: DataFrame) -> DataFrame:
    """Build each title's cumulative summary at the end of every record-time month with sales.

    Sales are tagged with their month and sorted once, in offset blocks. Each block contributes its
    seats sold to date to each of the title's months, which spreads the snapshots across tasks.
    """
    sales_with_month = valid_sales(events).withColumn(
        "sales", F.array(F.struct(month_start("record_time"), "seats"))
    )
    blocks = OrderedLists("movie_title", "sales").per_block(
        sales_with_month, DEFAULT_BLOCK_BITS
    )
    block_metadata = {
        "block": position(),
        "own_months": F.array_distinct("sales.month_start"),
    }
    blocks = materialise(blocks.withColumns(block_metadata), "dated-blocks")
    months_agg = {
        "months": F.array_distinct(F.flatten(F.collect_set(F.sort_array("own_months"))))
    }
    sales_to_date = F.filter(
        "sales", lambda sale: sale["month_start"] <= F.col("month_start")
    )
    seats = concat_in_order("seats")
    return (
        with_group_totals(blocks, "movie_title", "block", months_agg)
        .withColumn("month_start", F.explode("months"))
        .filter(F.col("month_start") >= F.array_min("own_months"))
        .withColumn("seats", F.flatten(sales_to_date["seats"]))
        .groupBy("movie_title", "month_start")
        .agg(
            F.size(seats).cast("bigint").alias("tickets_sold_total"),
            seats.alias("seats_sold"),
        )
    )


def ticket_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's update history, one row per sale.

    Each row has the sale's sequence number within its title, the running total and the seats it
    appended. Concatenating those seats up to any update gives the full list at that point.
    """
    return build_changelog(read_table(spark, data_dir, "ticket_events"))


def ticket_seat_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ordered seat list in pages of 1,000 seats.

    One row per title and page, numbered from 1. Concatenating the pages gives the summary's list.
    """
    return seat_pages(read_table(spark, data_dir, "ticket_events"))


def ticket_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ticket total and seat list as of the end of each month with a sale.

    One row per title and record-time month. Record time determines which sales a row includes, but
    their seats stay in arrival order.
    """
    return build_monthly_snapshots(read_table(spark, data_dir, "ticket_events"))
