"""Tests for JSON encoding and decoding of transactions and summaries."""

import json
import random
from datetime import datetime
from decimal import Decimal

import pytest

from tallyline.operators.json_records import discover_fields
from tallyline.plans.bank.records import (
    TRANSACTION_FIELDS,
    decode_summaries,
    decode_transactions,
    encode_transaction_json,
)
from tests import by_hand
from tests.support import assert_same_rows, frame, make_transaction

# All payloads in this file are synthetic test data, and many are deliberately corrupted.
TIME_FIELD = '"transactionDateTime":"2024-06-01T10:00:00"'
VALID_TRANSACTION = make_transaction("Ann", 1)

AMOUNTS = """0 -0 0.1 -12.50 1e2 1E+2 25e-1 0e99 0.0E-99999999999 1e-999999999 1e999999999
    1e2147483647 4E+30 999999999999999999.99999999999999999999 1000000000000000000
    999999999999999999.999999999999999999995 0.000000000000000000005 -0.000000000000000000005
    0.000000000000000000004999 1.234567890123456789012345 01 1. .5 +1 --1 1e 0x10 NaN Infinity true
    null [1] {} "5" "-5.5e1" "" "5|" "|5" "12,50" "NaN" "+5" "05" "5\\n" "\\u0035" "٥" """.split()
TIMES = """2024-02-29T23:59 2023-02-29T10:00 2024-06-01T24:00:00 2024-06-01T10:00:60 2024-06-01T10
    2024-06-01 2024-06-01T10:00:00.123456789 2024-06-01T10:00:00.1234567890 2024-06-01T10:00:00.
    2024-06-01T10:00:00Z 2024-06-01T10:00:00+02:00 0000-01-01T00:00 0001-01-01T00:00
    9999-12-31T23:59:59.999999999 1582-10-10T00:00 2024-6-1T10:00 2024-06-01t10:00
    2025-03-09T02:30:00 2024-06-01T10:00\\n""".split() + [
    "2024-06-01 10:00:00",
    "",
]
CALENDAR_CASES = [
    f"{year}-{month:02}-{day:02}T10:00"
    for year in (1900, 2000, 2023, 2024)
    for month in range(14)
    for day in range(33)
] + [
    f"2024-06-01T{hour:02}:{min_sec}"
    for hour in range(26)
    for min_sec in ("59:59", "60:00", "00:60")
]
JSON_STRUCTURE_CASES = [
    None,
    "",
    " ",
    "null",
    "5",
    '"text"',
    "{}",
    f"[{VALID_TRANSACTION}]",
    f" \n{VALID_TRANSACTION}\t\r",
    f"﻿{VALID_TRANSACTION}",
    VALID_TRANSACTION + VALID_TRANSACTION,
    f"{VALID_TRANSACTION},{VALID_TRANSACTION}",
    VALID_TRANSACTION + " x",
    VALID_TRANSACTION + "}",
    VALID_TRANSACTION + "]}",
    VALID_TRANSACTION + ',{"end":""}]}',
    VALID_TRANSACTION + '],"items":[' + VALID_TRANSACTION,
    VALID_TRANSACTION.replace('"', "'"),
    VALID_TRANSACTION[:-1] + ",}",
    VALID_TRANSACTION[:-1] + ",5:6}",
    VALID_TRANSACTION[:-1] + ',"x":NaN}',
    VALID_TRANSACTION[:-1] + ',"x":"\\q"}',
    VALID_TRANSACTION[:-1] + ',"x":"a\tb"}',
    VALID_TRANSACTION[:-1] + ',"x":[1,{"y":01}]}',
    VALID_TRANSACTION[:-1] + "/* note */}",
    VALID_TRANSACTION[:-1] + ',"amount":2}',
    VALID_TRANSACTION[:-1] + ',"amount":null}',
    VALID_TRANSACTION[:-1] + ',"clientName":null}',
    VALID_TRANSACTION[:-1] + ',"corrupt":"x","end":"y"}',
    VALID_TRANSACTION[:-1] + ',"memo":"' + 'x\\"' * 50_000 + '"}',
    VALID_TRANSACTION[:-1] + ',"memo":"' + '\\"' * 200_000,
    VALID_TRANSACTION.replace("amount", "Amount"),
    VALID_TRANSACTION.replace("amount", "\\u0061mount"),
    '{"fee":{"amount":9},"amount":1,' + TIME_FIELD + "}",
    '{"fee":{"amount":9},' + TIME_FIELD + "}",
    '{"amount":{},"amount":3,' + TIME_FIELD + "}",
    '{"amount":0.' + "3" * 5000 + "," + TIME_FIELD + "}",
    *(
        f'{{"clientName":{name},"amount":1,{TIME_FIELD}}}'
        for name in ("5", "true", "[]", '{"a":1}')
    ),
]
NAMES = [
    None,
    "",
    " ",
    "|",
    "5|",
    "[x]",
    'a"b',
    "a\\",
    "Zoë",
    "李",
    "🌿",
    "a\nb\x01\x7f ",
    "$1",
]


def generate_corrupted_texts(count: int) -> list[str]:
    rng = random.Random(7)
    valid_texts = [
        make_transaction("Ann", "-12.5", "2024-06-01T10:00:00.25"),
        '{ "tags" : [1, "a\\"", {"b": null}], "amount" : "1e1",'
        + TIME_FIELD
        + ', "ok": true }',
    ]
    texts = []
    for _ in range(count):
        chars = list(rng.choice(valid_texts))
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(chars))
            inserted = rng.choices('"\\,:{}[] 019.-e|', k=rng.randint(0, 1))
            chars[index : index + rng.randint(0, 1)] = inserted
        texts.append("".join(chars))
    return texts + [
        text[:length] for text in valid_texts for length in range(len(text))
    ]


def values(spark, texts):
    return frame(spark, [(text,) for text in texts], "record_value string")


@pytest.mark.parametrize(
    "texts",
    [
        pytest.param(
            [make_transaction("Ann", amount) for amount in AMOUNTS], id="amounts"
        ),
        pytest.param(
            [" " + make_transaction("Ann", amount) for amount in AMOUNTS], id="padded"
        ),
        pytest.param([make_transaction("Ann", 1, time) for time in TIMES], id="times"),
        pytest.param(
            [make_transaction("Ann", 1, time) for time in CALENDAR_CASES], id="calendar"
        ),
        pytest.param([make_transaction(name, 1) for name in NAMES], id="escaped names"),
        pytest.param(
            [VALID_TRANSACTION.replace("Ann", name) for name in NAMES[1:]],
            id="raw names",
        ),
        pytest.param(JSON_STRUCTURE_CASES, id="shapes"),
        pytest.param(generate_corrupted_texts(20_000), id="random damage"),
    ],
)
def test_decoding_matches_strict_parser(spark, texts):
    rows = decode_transactions(values(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        actual = row.reason or (row.client_name, row.amount, row.transaction_time)
        assert actual == by_hand.parse_transaction(row.record_value), row.record_value[
            :200
        ]


def test_field_types_match_strict_parser(spark):
    json_types = {
        str: "string",
        Decimal: "number",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    texts = JSON_STRUCTURE_CASES[1:] + generate_corrupted_texts(3000)
    expected = [
        (text, name, json_types.get(type(value), "null"))
        for text in texts
        for name, value in (by_hand.parse_json_object(text) or {}).items()
    ]
    assert_same_rows(
        discover_fields(values(spark, texts), TRANSACTION_FIELDS), expected
    )


def test_encoded_transactions_round_trip_exactly(spark):
    amounts = [
        "0",
        "75",
        "-0.00000000000000000001",
        "999999999999999999.99999999999999999999",
    ]
    times = [datetime(1, 1, 1), datetime(2025, 3, 9, 2, 30, 0, 120000), datetime.max]
    rows = [
        (name, Decimal(a), time) for name in NAMES for a in amounts for time in times
    ]
    schema = "client_name string, amount decimal(38,20), transaction_time timestamp_ntz"
    encoded_df = frame(spark, rows, schema).select(encode_transaction_json())

    texts = [text for (text,) in encoded_df.collect()]
    assert [by_hand.parse_transaction(text) for text in texts] == rows
    assert make_transaction(None, "75.0", "2025-03-09T02:30:00.12") in texts
    assert_same_rows(
        decode_transactions(encoded_df).drop("record_value", "reason"), rows
    )


@pytest.mark.parametrize(
    "count, status",
    [(2, "summary"), (-(2**63), "summary"), (2**63, "malformed"), (2.0, "malformed")]
    + [("2", "malformed"), (None, "malformed")],
)
def test_summary_count_must_be_64_bit_json_integer(spark, count, status):
    fields = {
        "clientName": "Ann",
        "totalAmount": 1.5,
        "transactionCount": count,
        "latestTransactionDateTime": "2024-06-01T10:00",
    }
    texts = [json.dumps(fields), json.dumps(fields, separators=(",", ":"))]
    summary = ("Ann", Decimal("1.5"), count, datetime(2024, 6, 1, 10))
    expected = (status, *(summary if status == "summary" else [None] * 4))
    assert_same_rows(
        decode_summaries(values(spark, texts)).drop("record_value"), [expected] * 2
    )


def test_decoding_handles_deep_nesting_and_long_field_names(spark):
    nested_json = '[{"a":' * 20_000 + "1" + "}]" * 20_000
    long_name = "n\\u00e9" * 40_000
    extra_fields = [
        f'"x":{nested_json}',
        f'"{long_name}" :{{"{long_name}":"{long_name}"}}',
    ]
    extra_fields += [f'"x":{nested_json[:-1]}', f'"{long_name}\\q":1']
    decoded_df = decode_transactions(
        values(spark, [f"{{{field},{VALID_TRANSACTION[1:]}" for field in extra_fields])
    )
    assert [row.reason or row.amount for row in decoded_df.collect()] == [
        1,
        1,
        *["not_object"] * 2,
    ]
