"""Tests for reconciling streaming rollups against a batch rebuild."""

from tallyline.plans.bank import rollup as bank
from tallyline.plans.catalog import load_reference_sql
from tallyline.plans.operations import reconciliation
from tallyline.schemas import TEXT_RECORD_SCHEMA
from tallyline.streaming.job import StreamJob
from tests.support import (
    Feed,
    assert_same_rows,
    frame,
    make_records,
    run_sql,
    make_transaction,
)


def test_reconcile_is_null_safe_and_compares_array_order(spark):
    schema = "k string, name string, seats array<string>"
    matching = [("", None, None), ("nulls", None, ["A", None])]
    expected = [("order", "n", ["A", None]), ("name", None, []), ("lost", None, None)]
    actual = [("order", "n", [None, "A"]), ("name", "", []), ("stray", None, None)]
    status_df = reconciliation.reconcile(
        frame(spark, matching + expected, schema),
        frame(spark, matching + actual, schema),
        "k",
    )
    assert dict(status_df.collect()) == {
        "": "match",
        "nulls": "match",
        "order": "differs",
        "name": "differs",
        "lost": "missing",
        "stray": "unexpected",
    }


def test_detects_duplicate_and_missing_input_files(spark, tmp_path):
    rows = make_records(
        *[(name, make_transaction(name, 1)) for name in ("Ann", "Bob", "Cy", "Di")]
    )
    feed = Feed(spark, tmp_path / "in", TEXT_RECORD_SCHEMA).add(rows[:3]).add(rows[:1])
    with StreamJob(spark, str(tmp_path / "job")) as job:
        bank.start_text_rollup(job, feed.stream())
    assert_same_rows(
        reconciliation.reconcile_bank(frame(spark, rows, TEXT_RECORD_SCHEMA), job.home),
        [
            ("bank", "differs", 1, "Ann"),
            ("bank", "match", 2, "Bob"),
            ("bank", "missing", 1, "Di"),
        ],
    )


def test_sample_rollups_match_batch_rebuilds(spark, sample_dir):
    expected = []
    for rollup_name, query_name in [
        ("bank", "client_summaries"),
        ("tickets", "movie_summaries"),
    ]:
        keys = [
            row[0]
            for row in run_sql(sample_dir, load_reference_sql(query_name)).fetchall()
        ]
        expected.append((rollup_name, "match", len(keys), min(keys)))
    assert_same_rows(reconciliation.rollup_reconciliation(spark, sample_dir), expected)
