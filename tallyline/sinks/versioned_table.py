"""Versioned tables that a batch job fully refreshes on each run.

Each run writes a ``version=N`` subfolder, and the highest version is current. Nothing is overwritten,
so concurrent readers are unaffected and a failed run leaves the previous version current.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyline.session import run_concurrently
from tallyline.storage import Location, write_atomically

_VERSION_PREFIX = "version="


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as a new version of the table at ``path``, and return them as written."""
    spark = rows.sparkSession
    next_version = (
        max(Location(spark, path).numbered_entries(_VERSION_PREFIX), default=0) + 1
    )
    folder = f"{path}/{_VERSION_PREFIX}{next_version}"
    write_atomically(rows, folder, partition_by)
    return spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)


def replace_tables(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Run :func:`replace_table` concurrently for several named tables under ``folder``."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(replace_table, rows, f"{folder}/{name}")
        for name, rows in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes)))


def list_version_folders(spark: SparkSession, path: str) -> list[str]:
    """List a table's version folders, oldest first. Empty if ``path`` is not a versioned table."""
    versions = Location(spark, path).numbered_entries(_VERSION_PREFIX)
    return [f"{path}/{_VERSION_PREFIX}{version}" for version in versions]


def read_current_version(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the table at ``path``."""
    version_folders = list_version_folders(spark, path)
    if not version_folders:
        raise FileNotFoundError(f"No table has been written at {path}.")
    return spark.read.parquet(version_folders[-1])
