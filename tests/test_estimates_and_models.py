"""Tests that estimates stay within error bounds and models beat baselines on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.functions.local_time import local_time_literal
from tallyline.plans.bank import estimates, models
from tallyline.plans.bank.records import read_archived_transactions
from tallyline.plans.catalog import load_reference_sql
from tallyline.plans.tickets import forecast, seats
from tallyline.plans.tickets.records import valid_sales
from tallyline.schemas import SELL_EVENT_RECORD_SCHEMA
from tallyline.sources.files import read_table
from tallyline.streaming.job import StreamJob
from tests import by_hand
from tests.support import Feed, assert_same_rows, make_records, run_sql


@pytest.fixture(scope="module")
def large_dir(sample_root):
    return str(sample_root / "sf0.1")


@pytest.fixture(scope="module")
def from_archive(large_dir):
    """Return a function that runs a SELECT list and optional clauses on valid archived transactions."""
    source_sql = load_reference_sql("archived_transactions")
    return lambda columns, clauses="": run_sql(
        large_dir, f"SELECT {columns} FROM ({source_sql}) {clauses}"
    ).fetchall()


def test_active_clients(spark, large_dir, from_archive):
    keys_by_day = defaultdict(list)
    for day, key in from_archive("record_time::DATE, record_key"):
        keys_by_day[day].append(key)
    rows = estimates.bank_active_clients_approx(spark, large_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(day, len(keys)) for day, keys in keys_by_day.items()],
    )
    for day, _, *approx_counts in rows:
        windows = [
            [keys_by_day[d] for d in keys_by_day if day - timedelta(n) < d <= day]
            for n in (1, 30, 9999)
        ]
        assert approx_counts == pytest.approx(
            [len(set().union(*w)) for w in windows], rel=0.05, abs=2
        )


def test_amount_quantiles(spark, large_dir, from_archive):
    amounts_by_month = dict(
        from_archive(
            "date_trunc('month', transaction_time)::DATE, list(amount ORDER BY amount)",
            "GROUP BY 1",
        )
    )
    rows = estimates.bank_amount_quantiles_approx(spark, large_dir).collect()
    assert_same_rows(
        [r[:4] for r in rows],
        [(m, len(a), a[0], a[-1]) for m, a in amounts_by_month.items()],
    )
    for month, count, _, _, *approx_quantiles in rows:
        for probability, estimate in zip((0.01, 0.5, 0.99), approx_quantiles):
            min_rank = max(math.floor((probability - 0.002) * count), 1)
            max_rank = min(math.ceil((probability + 0.002) * count) + 1, count)
            assert (
                float(amounts_by_month[month][min_rank - 1])
                <= estimate
                <= float(amounts_by_month[month][max_rank - 1])
            )


def check_frequent_keys(rows, exact_counts):
    total = sum(exact_counts.values())
    assert {row.record_key for row in rows} >= {
        k for k, n in exact_counts.items() if n >= 0.002 * total
    }
    for key, estimate, keyed_records in rows:
        assert keyed_records == total
        assert exact_counts[key] >= 0.001 * total >= abs(estimate - exact_counts[key])


def test_frequent_keys_on_sample_data(spark, large_dir):
    sql = "SELECT record_key, count(*) FROM bank_records WHERE record_key IS NOT NULL GROUP BY 1"
    exact_counts = dict(run_sql(large_dir, sql).fetchall())
    check_frequent_keys(
        estimates.bank_hot_keys_approx(spark, large_dir).collect(), exact_counts
    )


def test_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    ids = F.col("id")
    key = (
        F.when(ids % 500 == 0, "")
        .when(ids % 1100 == 1, "rare")
        .otherwise(ids.cast("string"))
    )
    records = spark.range(500_000, numPartitions=3).select(key.alias("record_key"))
    exact_counts = Counter(records.toArrow()["record_key"].to_pylist())
    check_frequent_keys(estimates.find_frequent_keys(records).collect(), exact_counts)


def test_distinct_seats_on_sample_data(spark, large_dir):
    sales = by_hand.read_typed_sales(large_dir)
    rows = seats.ticket_distinct_seats_approx(spark, large_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(t, sum(map(len, s))) for t, s in sales.items()]
    )
    for title, _, estimate in rows:
        assert estimate == pytest.approx(
            len(set().union(*sales[title]) - {None}), rel=0.05, abs=2
        )


def test_distinct_seats_include_empty_string_and_exclude_null(spark, tmp_path):
    sales = [("odd", 3, ["", None, ""]), ("null", 1, [None])]
    sales += [
        ("big", 500, [f"{row}-{seat}" for seat in range(500)]) for row in range(200)
    ]
    feed = Feed(spark, tmp_path / "in", SELL_EVENT_RECORD_SCHEMA).add(
        make_records(*zip([None] * 202, sales))
    )
    with StreamJob(spark, str(tmp_path / "job")) as job:
        table = seats.start_seat_estimates(job, feed.stream())
    estimates_by_title = {
        title: estimate for title, _, estimate in table.read().collect()
    }
    assert estimates_by_title == {
        "odd": 1,
        "null": 0,
        "big": pytest.approx(100_000, rel=0.05),
    }


def test_client_segments_are_compact_and_non_empty(spark, large_dir, from_archive):
    rows = sorted(models.bank_client_segments(spark, large_dir).collect())
    feature_columns = (
        "record_key, count(*), avg(abs(amount)), avg((amount < 0)::INTEGER)"
    )
    expected = sorted(from_archive(feature_columns, "GROUP BY 1"))
    assert [row[0] for row in rows] == [row[0] for row in expected]
    np.testing.assert_allclose(
        [row[1:4] for row in rows], [row[1:] for row in expected], 1e-9
    )

    features = np.array(
        [
            [math.log(n), math.log1p(avg_abs_amount), debit_ratio]
            for _, n, avg_abs_amount, debit_ratio, _ in rows
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.5 * (features**2).sum()


def test_dormancy_model_beats_baseline_without_data_leakage(
    spark, large_dir, from_archive
):
    result = models.bank_dormancy_model(spark, large_dir)
    reference_columns = """record_key, count(*) FILTER (record_time < '2025-06-01') AS prior,
        count(*) FILTER (record_time >= '2025-06-01' AND record_time < '2025-07-01') = 0"""
    assert_same_rows(
        result.drop("probability"),
        from_archive(reference_columns, "GROUP BY 1 HAVING prior > 0"),
    )

    rows = sorted(result.collect())
    is_dormant = np.array([r.dormant for r in rows])
    risk = np.array([r.probability for r in rows])
    assert (risk[is_dormant][:, None] > risk[~is_dormant]).mean() >= 0.75
    assert ((risk - is_dormant) ** 2).mean() < is_dormant.var()

    pre_cutoff_df = read_archived_transactions(spark, large_dir, "record_time").filter(
        F.col("record_time") < local_time_literal(models.DEFAULT_CUTOFF)
    )
    pre_cutoff_predictions = sorted(
        models.predict_dormancy_risk(pre_cutoff_df).collect()
    )
    np.testing.assert_allclose(
        [row.probability for row in pre_cutoff_predictions], risk, atol=1e-9
    )


def test_forecast_beats_last_week_baseline_without_data_leakage(spark, large_dir):
    result = forecast.ticket_demand_forecast(spark, large_dir)
    reference_sql = f"""
        SELECT movie_title,
            sum(if(record_time::DATE BETWEEN '2025-06-16' AND '2025-06-22', ticket_count, 0)),
            sum(if(record_time::DATE BETWEEN '2025-06-23' AND '2025-06-29', ticket_count, 0))
        FROM ({load_reference_sql("valid_sales")}) GROUP BY 1 HAVING min(record_time) < '2025-06-23'"""
    assert_same_rows(
        result.drop("forecast_tickets"), run_sql(large_dir, reference_sql).fetchall()
    )

    last_week, actual, predicted = np.array(
        [row[1:] for row in sorted(result.collect())]
    ).T
    assert predicted.min() >= 0
    assert abs(predicted - actual).sum() < 0.9 * abs(last_week - actual).sum()

    pre_cutoff_df = valid_sales(read_table(spark, large_dir, "ticket_events")).filter(
        F.col("record_time") < local_time_literal(forecast.DEFAULT_CUTOFF)
    )
    pre_cutoff_predictions = sorted(forecast.forecast_demand(pre_cutoff_df).collect())
    np.testing.assert_allclose(
        [row.forecast_tickets for row in pre_cutoff_predictions], predicted, atol=1e-9
    )
