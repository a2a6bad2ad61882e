"""Test that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from tallyline.plans.catalog import (
    REFERENCE_SQL_FILES,
    discover_queries,
    load_reference_sql,
)
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, run_sql

QUERIES = discover_queries()

SPLITTING_QUERIES = [
    "bank_amount_outliers",
    "bank_changelog",
    "bank_changelog_coalesced",
    "bank_name_history",
    "bank_out_of_order",
    "bank_summary_deltas",
    "custom_keyed_fold",
    "ticket_changelog",
    "ticket_monthly_snapshots",
    "ticket_rollup_batch",
    "ticket_seat_pages",
    "ticket_summary_audit",
]


def assert_matches_sql(spark, data_dir, query_name):
    result = QUERIES[query_name](spark, data_dir)
    expected = run_sql(data_dir, load_reference_sql(REFERENCE_SQL_FILES[query_name]))
    assert result.columns == expected.columns
    expected_rows = expected.fetchall()
    assert expected_rows
    assert_same_rows(result, expected_rows)


@pytest.mark.parametrize("name", REFERENCE_SQL_FILES)
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(spark, sample_dir, name)


@pytest.mark.parametrize("name", SPLITTING_QUERIES)
def test_hot_key_splitting_preserves_results(spark, sample_dir, split_hot_keys, name):
    assert_matches_sql(spark, sample_dir, name)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), rows=900)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.mark.parametrize("name", REFERENCE_SQL_FILES)
def test_query_matches_reference_sql_on_edge_cases(
    spark, odd_dir, split_hot_keys, name
):
    assert_matches_sql(spark, odd_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_produce_no_rows_or_zero_totals(spark, empty_dir, name):
    rows = QUERIES[name](spark, empty_dir).collect()
    if name == "ticket_input_metrics_stream":
        assert rows == [(0,) * 6]
    elif name == "rollup_progress_metrics":
        assert [(row.input_records, row.backlog_records) for row in rows] == [
            (0, 0)
        ] * 2
    elif name == "bank_book_totals_stream":
        assert [row[1:] for row in rows] == [(0, 0, 0)] * 3
    else:
        assert rows == []
