"""Batch and streaming readers for Parquet topic dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyline.schemas import TABLE_SCHEMAS
from tallyline.sinks.versioned_table import list_version_folders
from tallyline.storage import Location

DEFAULT_FILES_PER_BATCH = 1000

# By default Spark ignores files more than a week older than the newest, such as a restored dump.
_MAX_FILE_AGE = "36500d"


def read_dump(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all records from a Parquet file or folder, or a versioned table's current version."""
    if version_folders := list_version_folders(spark, path):
        path = version_folders[-1]
    parsed_schema = StructType.fromDDL(schema)
    return spark.read.schema(parsed_schema).parquet(path).select(*parsed_schema.names)


def stream_dump(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream records from a Parquet file or growing folder, oldest file first.

    A query starts at the earliest file and resumes from its checkpoint on restart. If the folder
    is partitioned into ``name=value`` subfolders, at least one must exist when the query starts.
    """
    if Location(spark, path).is_file():
        # The file source accepts only folders and globs, so use a glob matching just this file.
        folder, sep, filename = path.rpartition("/")
        path = f"{folder}{sep}{{{filename}}}"
    parsed_schema = StructType.fromDDL(schema)
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(parsed_schema).parquet(path).select(*parsed_schema.names)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir`` using its predefined schema."""
    return read_dump(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the named table from ``data_dir`` using its predefined schema."""
    return stream_dump(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name], files_per_batch
    )
