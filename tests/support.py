"""Helpers for building small test inputs and comparing results."""

import json
import os
from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyline.schemas import TABLE_SCHEMAS, REGISTRY_TABLE_SCHEMA
from tallyline.sources.files import stream_dump, table_path

SENT_AT = datetime(2024, 6, 1, 12)


def _to_hashable(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return bytes(value) if isinstance(value, bytearray) else value


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert not (unexpected or missing), f"unexpected {unexpected}, missing {missing}"


def run_sql(data_dir, sql: str) -> duckdb.DuckDBPyRelation:
    """Run DuckDB SQL against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        if os.path.exists(table_path(data_dir, name)):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection.sql(sql)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def record(
    offset: int, key: str | None, *value, partition: int = 0, time: datetime = SENT_AT
):
    """Build a topic record: offset, partition, timestamp and key, followed by the value columns."""
    return (offset, partition, time, key, *value)


def make_records(*pairs: tuple) -> list[tuple]:
    """Build records in partition 0 from ``(key, *value)`` tuples, with offsets starting at 0."""
    return [record(offset, *pair) for offset, pair in enumerate(pairs)]


def make_transaction(
    client_name: str | None, amount, time: str = "2024-06-01T10:00:00"
) -> str:
    """Build a transaction as a compact JSON string, inserting ``amount`` verbatim."""
    return f'{{"clientName":{json.dumps(client_name)},"amount":{amount},"transactionDateTime":"{time}"}}'


def make_sale(title: str | None, seats: str) -> tuple:
    """Build a valid sell event from space-separated seat labels."""
    return (title, len(seats.split()), seats.split())


def make_avro_schema(fields: dict) -> dict:
    """Build an Avro record schema from a mapping of field names to types."""
    avro_fields = [
        {"name": name, "type": field_type} for name, field_type in fields.items()
    ]
    return {
        "type": "record",
        "name": "Value",
        "namespace": "example",
        "fields": avro_fields,
    }


_STRING_ARRAY_TYPE = {"type": "array", "items": "string"}
SELL_EVENT_SCHEMA = make_avro_schema(
    {"movieTitle": "string", "ticketCount": "int", "seats": _STRING_ARRAY_TYPE}
)
SUMMARY_SCHEMA = make_avro_schema(
    {
        "movieTitle": "string",
        "ticketsSoldTotal": "long",
        "seatsSold": _STRING_ARRAY_TYPE,
    }
)


def make_registry(spark: SparkSession, schemas: dict | None = None) -> DataFrame:
    """Build a registry of writer schemas by ID, defaulting to 1 (sell events) and 2 (summaries)."""
    schemas = schemas or {1: SELL_EVENT_SCHEMA, 2: SUMMARY_SCHEMA}
    rows = [
        (schema_id, "subject", 1, json.dumps(schema))
        for schema_id, schema in schemas.items()
    ]
    return frame(spark, rows, REGISTRY_TABLE_SCHEMA)


class Feed:
    """A file-based streaming source in which each added file becomes one micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.files = 0
        folder.mkdir(parents=True)

    def add(self, rows: pa.Table | Iterable[tuple]) -> "Feed":
        table = (
            rows if isinstance(rows, pa.Table) else make_arrow_table(rows, self.schema)
        )
        self.files += 1
        staging_path = self.folder / f".{self.files}"
        pq.write_table(table, staging_path)
        # Spark orders files by modification time, so each file needs a distinct one.
        os.utime(staging_path, (self.files, self.files))
        staging_path.rename(self.folder / f"{self.files}.parquet")
        return self

    def stream(self) -> DataFrame:
        return stream_dump(self.spark, str(self.folder), self.schema, files_per_batch=1)
