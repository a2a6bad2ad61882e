"""Slow, pure-Python reference implementations of the library, based on the format specs."""

import io
import json
import re
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow.parquet as pq

from tallyline.sources.files import table_path

EXACT_CONTEXT = Context(prec=200)

_NUMBER_PATTERN = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_TIME_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,9})?)?", re.ASCII
)


def read_table_rows(data_dir, name: str) -> list[dict]:
    """Read a table's rows, sorting topic records by partition and offset."""
    rows = pq.read_table(table_path(data_dir, name)).to_pylist()
    return sorted(
        rows, key=lambda row: (row.get("partition_no", 0), row.get("record_offset", 0))
    )


def parse_json_object(text: str) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            text, parse_float=Decimal, parse_int=Decimal, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _parse_amount(value) -> Decimal | None:
    if isinstance(value, str) and _NUMBER_PATTERN.fullmatch(value):
        value = Decimal(value)
    if not isinstance(value, Decimal) or value.copy_abs() >= 10**18:
        return None
    value = value.quantize(Decimal("1e-20"), ROUND_HALF_UP, EXACT_CONTEXT)
    return value if value.copy_abs() < 10**18 else None


def _parse_time(value) -> datetime | None:
    if not (isinstance(value, str) and _TIME_PATTERN.fullmatch(value)):
        return None
    base_time, _, fraction = value.partition(".")
    try:
        return datetime.fromisoformat(base_time).replace(
            microsecond=int(fraction.ljust(6, "0")[:6])
        )
    except ValueError:
        return None


def parse_transaction(text: str | None) -> tuple | str:
    """Return ``(name, amount, time)``, or the rejection reason if the transaction is invalid."""
    if text is None:
        return "null_value"
    if (fields := parse_json_object(text)) is None:
        return "not_object"
    if (amount := _parse_amount(fields.get("amount"))) is None:
        return "bad_amount"
    if (time := _parse_time(fields.get("transactionDateTime"))) is None:
        return "bad_time"
    name = fields.get("clientName")
    return (name, amount, time) if name is None or isinstance(name, str) else "bad_name"


def balances(records: list[dict]) -> list[tuple]:
    accounts = defaultdict(lambda: [Decimal(0), [], []])
    for row in records:
        transaction = parse_transaction(row["record_value"])
        if row["record_key"] is not None and isinstance(transaction, tuple):
            account = accounts[row["partition_no"], row["record_key"]]
            new_balance = EXACT_CONTEXT.add(account[0], transaction[1])
            account[1 if new_balance >= 0 else 2].append(row["record_offset"])
            account[0] = new_balance if new_balance >= 0 else account[0]
    return [
        (*key, balance, len(applied), len(declined), min(declined, default=None))
        for key, (balance, applied, declined) in accounts.items()
    ]


def group_sales_by_title(events) -> dict[str, list[list]]:
    """Group the seat lists of valid ``(title, count, seats)`` events by title."""
    sales = defaultdict(list)
    for title, count, seats in events:
        if title is not None and seats and count == len(seats):
            sales[title].append(seats)
    return sales


def read_typed_sales(data_dir) -> dict[str, list[list]]:
    values = (row["record_value"] for row in read_table_rows(data_dir, "ticket_events"))
    return group_sales_by_title(value.values() for value in values if value)


def avro_long(number: int) -> bytes:
    remaining = 2 * number if number >= 0 else -2 * number - 1
    digits = []
    while remaining >= 128:
        remaining, digit = divmod(remaining, 128)
        digits.append(digit + 128)
    return bytes([*digits, remaining])


def avro_string(text: str) -> bytes:
    return avro_long(len(text.encode())) + text.encode()


def avro_strings(texts: list[str]) -> bytes:
    block = avro_long(len(texts)) + b"".join(map(avro_string, texts)) if texts else b""
    return block + b"\0"


def frame_header(schema_id: int) -> bytes:
    return b"\0" + schema_id.to_bytes(4, "big")


def avro_frame(
    schema_id: int, title: str, ticket_count: int, seats: list[str]
) -> bytes:
    return (
        frame_header(schema_id)
        + avro_string(title)
        + avro_long(ticket_count)
        + avro_strings(seats)
    )


def _read_bytes(buffer: io.BytesIO, size: int) -> bytes:
    if size < 0 or len(data := buffer.read(size)) < size:
        raise EOFError
    return data


def _read_avro_value(buffer: io.BytesIO, avro_type):
    if isinstance(avro_type, list):
        return _read_avro_value(buffer, avro_type[_read_avro_value(buffer, "long")])
    if isinstance(avro_type, dict):
        items = []
        while count := _read_avro_value(buffer, "long"):
            if count < 0:
                _read_avro_value(buffer, "long")
            items += [
                _read_avro_value(buffer, avro_type["items"]) for _ in range(abs(count))
            ]
        return items
    if avro_type == "string":
        return _read_bytes(buffer, _read_avro_value(buffer, "long")).decode(
            errors="replace"
        )
    if avro_type == "null":
        return None
    digits = [_read_bytes(buffer, 1)[0]]
    while digits[-1] >= 128:
        digits.append(_read_bytes(buffer, 1)[0])
    zigzag = sum(digit % 128 * 128**position for position, digit in enumerate(digits))
    return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2


def read_decoded_frames(data_dir) -> list[tuple]:
    """Decode raw frames to ``(partition, offset, key, status, schema_id, title, count, seats)``."""
    schemas = {
        row["schema_id"]: {
            f["name"]: f["type"] for f in json.loads(row["schema_json"])["fields"]
        }
        for row in read_table_rows(data_dir, "writer_schemas")
    }

    def decode(data):
        if data is None:
            return ("null_value", None, None, None, None)
        if len(data) < 5 or data[0]:
            return ("bad_header", None, None, None, None)
        schema_id = int.from_bytes(data[1:5], "big")
        if "ticketCount" not in schemas.get(schema_id, {}):
            status = "wrong_schema" if schema_id in schemas else "unknown_schema"
            return (status, schema_id, None, None, None)
        body = io.BytesIO(data[5:])
        try:
            event = {
                name: _read_avro_value(body, avro_type)
                for name, avro_type in schemas[schema_id].items()
            }
        except (EOFError, IndexError):
            return ("bad_body", schema_id, None, None, None)
        return (
            "ok",
            schema_id,
            event["movieTitle"],
            event["ticketCount"],
            event["seats"],
        )

    return [
        (
            row["partition_no"],
            row["record_offset"],
            row["record_key"],
            *decode(row["record_value"]),
        )
        for row in read_table_rows(data_dir, "ticket_frames")
    ]


def build_summary_frames(data_dir) -> list[tuple]:
    """Return ``(title, total, frame)`` for each title with a valid raw frame."""
    sales = group_sales_by_title(row[5:] for row in read_decoded_frames(data_dir))
    seats_by_title = {title: sum(seat_lists, []) for title, seat_lists in sales.items()}
    return [
        (t, len(seats), avro_frame(2, t, len(seats), seats))
        for t, seats in seats_by_title.items()
    ]


def find_connected_components(nodes, is_adjacent) -> list[list]:
    """Return the connected components of ``nodes``, with edges defined by ``is_adjacent``."""
    components = []
    for node in nodes:
        adjacent = [
            c for c in components if any(is_adjacent(node, other) for other in c)
        ]
        components = [c for c in components if c not in adjacent] + [
            sum(adjacent, [node])
        ]
    return components
