"""Tests that query plans scale: column pruning, predicate pushdown, few shuffles and low skew."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators import running
from tallyline.operators.group_totals import with_group_totals
from tallyline.operators.hot_keys import find_hot_keys
from tallyline.plans.bank import handover
from tallyline.plans.bank.records import accepted_transactions
from tallyline.plans.bank.rollup import summarise_transactions
from tallyline.plans.catalog import discover_queries
from tallyline.plans.tickets.history import build_monthly_snapshots
from tallyline.session import get_shuffle_partitions, temporary_settings
from tallyline.sources.files import read_table, stream_table
from tallyline.streaming.job import StreamJob

QUERIES = discover_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_if_large(spark):
    """Simulate a large input: use many shuffle partitions and disable AQE and auto-broadcast."""
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


def skewed_records(spark) -> DataFrame:
    """Return records for one topic partition, a third of which share the same key."""
    offset = F.col("id")
    return spark.range(600_000).select(
        F.lit(0).alias("partition_no"),
        offset.alias("record_offset"),
        F.when(offset % 3 == 0, -1).otherwise(offset % 5000).alias("record_key"),
    )


def measure_skew(df: DataFrame) -> float:
    """Return the ratio of max to mean rows per partition, forcing evaluation of every column."""
    stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.xxhash64(*df.columns))
    )
    counts = [count for _, count, _ in stats_df.collect()]
    return max(counts) / sum(counts) * get_shuffle_partitions(df.sparkSession)


def test_transactions_are_parsed_once_in_jvm_and_aggregated_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        summarise_transactions(
            accepted_transactions(read_table(spark, sample_dir, "bank_records"))
        )
    )
    before_first_shuffle = plan.rpartition("Exchange")[2]
    assert plan.count("from_json") == 1
    assert "Python" not in plan
    assert "HashAggregate" in before_first_shuffle
    assert "PushedFilters: [IsNotNull(record_key)]" in before_first_shuffle


def test_filter_is_pushed_down_without_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["ticket_valid_rekeyed"](spark, sample_dir), "formatted")
    assert "GreaterThan(record_value.ticket_count,0)" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "bank_hot_keys_approx",
        "consumer_lag",
        "topic_partition_profile",
        "topic_replay_offsets",
    ],
)
def test_key_and_offset_reports_prune_value_column(spark, sample_dir, plan_of, name):
    scans = re.findall(
        "ReadSchema: .*", plan_of(QUERIES[name](spark, sample_dir), "formatted")
    )
    assert scans and not any("record_value" in scan for scan in scans)


@pytest.mark.parametrize("name", ["bank_top_clients", "ticket_weekly_chart"])
def test_top_n_queries_apply_group_limit_before_shuffle(
    spark, sample_dir, plan_of, as_if_large, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)
    assert not re.search("Cartesian|NestedLoop", plan)


def test_running_count_mitigates_hot_key_skew(spark, as_if_large):
    records_df = skewed_records(spark)
    measures = {"place": running.count()}
    hot_keys = find_hot_keys(records_df, "record_key")
    assert (
        measure_skew(
            running.with_running_measures(records_df, ["record_key"], measures, None)
        )
        > 10
    )
    assert (
        measure_skew(
            running.with_running_measures(
                records_df, ["record_key"], measures, hot_keys
            )
        )
        < 2
    )


def test_group_totals_mitigate_hot_key_skew(spark, as_if_large):
    aggregations = {"members": F.count("*")}
    result_df = with_group_totals(
        skewed_records(spark), "record_key", "record_offset", aggregations
    )
    assert measure_skew(result_df) < 2


def test_takeover_pushes_down_offsets_and_scans_once(
    spark, sample_dir, plan_of, tmp_path
):
    records_df = read_table(spark, sample_dir, "bank_records")
    plan = plan_of(handover.read_from_offsets(records_df, {0: 70, 4: 90}), "formatted")
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(record_offset,90\)", plan)

    with StreamJob(spark, str(tmp_path)) as job:
        stream_df = stream_table(spark, sample_dir, "bank_records")
        commits_df = read_table(spark, sample_dir, "consumer_commits")
        handover.start_rollup_from_commits(job, stream_df, commits_df)
    assert (
        0
        < sum(progress.numInputRows for progress in job.queries[0].recentProgress)
        <= records_df.count()
    )


def test_monthly_snapshots_of_hot_title_are_distributed_across_partitions(
    spark, as_if_large
):
    month = F.make_timestamp_ntz(
        *map(F.lit, (2025, F.col("record_offset") % 12 + 1, 1, 0, 0, 0))
    )
    sale = F.expr(
        "named_struct('movie_title', 'hit', 'ticket_count', 1, 'seats', array('A'))"
    )
    events_df = skewed_records(spark).withColumns(
        {"record_time": month, "record_value": sale}
    )
    snapshots_df = build_monthly_snapshots(events_df.filter("record_offset % 25 = 0"))
    snapshot_stats = snapshots_df.select(
        F.spark_partition_id(), F.size("seats_sold")
    ).collect()
    assert sorted(seat_count for _, seat_count in snapshot_stats) == list(
        range(2000, 24_001, 2000)
    )
    assert len({partition_id for partition_id, _ in snapshot_stats}) > 6
