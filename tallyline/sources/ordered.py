"""Stream a completed dump so that offsets increase across micro-batches.

Spark processes files by modification time, which in an export may not match offset order. Jobs
that apply irreversible state updates require offset order.
"""

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.schemas import POSITION_COLUMNS, TABLE_SCHEMAS, position
from tallyline.session import new_run_folder
from tallyline.sources.files import DEFAULT_FILES_PER_BATCH, stream_dump, table_path
from tallyline.storage import Location

DEFAULT_RECORDS_PER_FILE = 1_000_000


def order_dump(
    records: DataFrame, output: str, records_per_file: int = DEFAULT_RECORDS_PER_FILE
) -> None:
    """Write a sorted copy of a dump to a new directory so that it streams in arrival order.

    A global range sort distributes even a single topic partition across all tasks. File
    modification times are then set one second apart, ordered by each file's first record.
    """
    spark = records.sparkSession
    records.orderBy(*POSITION_COLUMNS).write.option(
        "maxRecordsPerFile", records_per_file
    ).parquet(output)
    by_file = (
        spark.read.schema(records.schema).parquet(output).groupBy("_metadata.file_name")
    )
    files_desc_df = by_file.agg(F.min(position()).alias("first")).orderBy(
        F.desc("first")
    )
    now = int(time.time())
    for age_seconds, file in enumerate(files_desc_df.toLocalIterator()):
        Location(spark, f"{output}/{file.file_name}").set_time(now - age_seconds)


def stream_table_in_order(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    records_per_file: int = DEFAULT_RECORDS_PER_FILE,
) -> DataFrame:
    """Stream a table from a data directory in arrival order.

    If the dump's files are out of order, it is first sorted into a temporary directory. For a
    resumable job, create a permanent sorted copy with :func:`order_dump` instead.
    """
    path = table_path(data_dir, table_name)
    dump_df = spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)
    if not (Location(spark, path).is_file() or _files_in_offset_order(dump_df)):
        path = new_run_folder(spark, "ordered-dump")
        order_dump(dump_df, path, records_per_file)
        Location(spark, path).discard_at_exit()
    return stream_dump(spark, path, TABLE_SCHEMAS[table_name], files_per_batch)


def _files_in_offset_order(dump_df: DataFrame) -> bool:
    """Return whether modification times strictly follow offset order. Reads only positions."""
    modified_at = F.unix_millis("_metadata.file_modification_time").alias("written")
    file_ranges_df = dump_df.groupBy("_metadata.file_path", modified_at).agg(
        F.min(position()).alias("first"), F.max(position()).alias("last")
    )
    # An unpartitioned window is acceptable here because there is only one row per file.
    window = Window.orderBy("written")
    out_of_order = F.lag("last").over(window) >= F.col("first")
    tied = F.lag("written").over(window) == F.col("written")
    return (
        file_ranges_df.withColumn("doubtful", out_of_order | tied)
        .filter("doubtful")
        .isEmpty()
    )
