"""Commands for inspecting queries and outputs from a terminal."""

import inspect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans.catalog import discover_queries
from tallyline.sinks.batch_log import BATCH_ID
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.sinks.versioned_table import (
    read_current_version,
    replace_table,
    list_version_folders,
)
from tallyline.storage import Location
from tallyline.streaming.job import StreamJob


def list_queries() -> None:
    """List the built-in queries and what each returns."""
    for name, query in discover_queries().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str = ""
) -> DataFrame:
    """Run a built-in query on a data directory, and write the result to ``output`` if given."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query named {name!r}; the command 'list' shows them all."
        )
    result_df = queries[name](spark, data_dir)
    return replace_table(result_df, output) if output else result_df


def current_rows(spark: SparkSession, table: str, key: str = "record_key") -> DataFrame:
    """Return the current rows of a keyed (streaming) or versioned (batch) table."""
    keyed_table = _try_open_keyed_table(spark, table, key.split(","))
    return keyed_table.read() if keyed_table else read_current_version(spark, table)


def list_expired(spark: SparkSession, table: str) -> None:
    """List a table's directories that hold only superseded data. Jobs never delete them."""
    keyed_table = _try_open_keyed_table(spark, table, key=[])
    for folder in (
        keyed_table.expired_folders()
        if keyed_table
        else list_version_folders(spark, table)[:-1]
    ):
        print(folder)


def start_tail(job: StreamJob, folder: str) -> None:
    """Tail an output directory from the beginning, printing each row as a line of JSON."""

    def print_batch(batch_df: DataFrame, _: int) -> None:
        for (line,) in batch_df.toLocalIterator():
            print(line)

    stream_df = job.spark.readStream.schema(
        job.spark.read.parquet(folder).schema
    ).parquet(folder)
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    job.each_batch(
        "tail", stream_df.select(F.to_json(F.struct("*"), options)), print_batch
    )


def _try_open_keyed_table(
    spark: SparkSession, path: str, key: list[str]
) -> KeyedTable | None:
    if not Location(spark, f"{path}/changes").exists():
        return None
    schema = spark.read.parquet(f"{path}/changes").drop(BATCH_ID).schema
    return KeyedTable(spark, path, schema, key)
