"""Tests for repairing rejected bank records for replay."""

from decimal import Decimal

from tallyline.plans.bank import repair
from tallyline.plans.bank.quality import quarantine_records
from tallyline.plans.bank.rollup import rebuild_summaries
from tallyline.schemas import TEXT_RECORD_SCHEMA
from tallyline.sources.files import read_dump
from tests import by_hand
from tests.support import assert_same_rows, frame, make_records, make_transaction

# All payloads in this file are synthetic, and most are deliberately corrupted.
VALID_TRANSACTION = make_transaction("Ann", "12.5")
REPAIRABLE_RECORDS = [
    (None, VALID_TRANSACTION),
    ("Ann", make_transaction("Ann", '"12,5"')),
    ("Ann", make_transaction("Ann", "12.5", "2024-06-01 10:00")),
    ("Ann", VALID_TRANSACTION.replace("amount", "AMOUNT")),
    (
        None,
        make_transaction("Ann", '"12,50"', "2024-06-01 10:00").replace(
            "client", "Client"
        ),
    ),
    (None, VALID_TRANSACTION[:-1] + ',"Amount":99}'),
    (
        "Ann",
        '{"fee":[{"amount":1}],' + VALID_TRANSACTION[1:].replace("amount", "Amount"),
    ),
]
UNREPAIRABLE_RECORDS = [
    (None, make_transaction(None, 1)),
    (None, None),
    ("Ann", None),
    ("Ann", VALID_TRANSACTION[:-1]),
    ("Ann", '{"Amount":1,' + VALID_TRANSACTION[1:].replace("amount", "AMOUNT")),
    ("Ann", make_transaction("Ann", '"1,250"')),
    ("Ann", make_transaction("Ann", 1, "2024-06-01T10:00:00+02:00")),
    ("Ann", make_transaction("Ann", 1, "2024-02-30 10:00")),
]


def test_repairs_only_unambiguous_errors(spark):
    records_df = frame(
        spark,
        make_records(
            *REPAIRABLE_RECORDS, *UNREPAIRABLE_RECORDS, ("Ann", VALID_TRANSACTION)
        ),
        TEXT_RECORD_SCHEMA,
    )
    repaired_rows = repair.repair_records(records_df).collect()
    assert sorted(row.record_offset for row in repaired_rows) == list(
        range(len(REPAIRABLE_RECORDS))
    )
    for row in repaired_rows:
        assert row.record_key == "Ann"
        assert by_hand.parse_transaction(row.record_value) == by_hand.parse_transaction(
            VALID_TRANSACTION
        )


def test_preserves_nested_fields_and_client_name_contents(spark):
    payload = (
        '{"fee":{"amount":"2,5"},'
        + make_transaction('}"Amount":"1,5" "amount":"1,5"', 1)[1:]
    )
    repaired_df = repair.repair_records(
        frame(spark, make_records((None, payload)), TEXT_RECORD_SCHEMA)
    )
    assert repaired_df.first().record_value == payload


def test_repaired_quarantine_records_replay_into_rollup(spark, tmp_path):
    records_df = frame(
        spark,
        make_records(*REPAIRABLE_RECORDS, *UNREPAIRABLE_RECORDS),
        TEXT_RECORD_SCHEMA,
    )
    repair.publish_repairs(
        quarantine_records(records_df, str(tmp_path)), f"{tmp_path}/topic"
    )
    replayed_df = read_dump(spark, f"{tmp_path}/topic/records", TEXT_RECORD_SCHEMA)
    summaries_df = rebuild_summaries(replayed_df, f"{tmp_path}/rollup")
    assert_same_rows(
        summaries_df.select("record_key", "total_amount"), [("Ann", Decimal("87.5"))]
    )


def reference_repair(key, payload):
    """Repair a record's parsed fields and return ``(key, amount)``, or ``None`` if unrepairable."""
    fields = {
        name.lower(): value
        for name, value in (by_hand.parse_json_object(payload) or {}).items()
    }
    name, amount, timestamp = map(
        fields.get, ("clientname", "amount", "transactiondatetime")
    )
    if isinstance(name, dict):
        return None
    normalised = make_transaction(
        name, str(amount).replace(",", "."), str(timestamp).replace(" ", "T")
    )
    decoded = by_hand.parse_transaction(normalised)
    key = name if key is None else key
    return (key, decoded[1]) if isinstance(decoded, tuple) and key is not None else None


def test_sample_repairs_match_reference_implementation(spark, sample_dir):
    expected = []
    for row in by_hand.read_table_rows(sample_dir, "bank_records"):
        key = row["record_key"]
        payload = row["record_value"] or ""
        is_rejected = key is None or isinstance(by_hand.parse_transaction(payload), str)
        if is_rejected and (repaired := reference_repair(key, payload)):
            expected.append((row["partition_no"], row["record_offset"], *repaired))
    assert expected
    result_df = repair.bank_repaired_records(spark, sample_dir)
    assert_same_rows(result_df.drop("record_value", "rejected_for"), expected)
