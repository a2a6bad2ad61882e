"""Persist and read the progress reports of a job's streaming queries."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.schemas import ENVELOPE_SCHEMA
from tallyline.sources.files import read_dump
from tallyline.storage import Location
from tallyline.streaming.job import StreamJob

_PROGRESS_FOLDER = "progress"

# The fields read from Spark's progress report, plus the input directory's record count.
_PROGRESS_SCHEMA = """
    recordsInFolder bigint,
    name string,
    batchId bigint,
    timestamp string,
    durationMs struct<triggerExecution: bigint>,
    stateOperators array<struct<
        numRowsTotal: bigint, numRowsUpdated: bigint, memoryUsedBytes: bigint>>,
    sources array<struct<metrics: struct<maxOffsetsBehindLatest: string>>>,
    observedMetrics struct<input: struct<records: bigint, newest_record_time: string>>
"""


def observe_batch_metrics(df: DataFrame) -> DataFrame:
    """Attach observed metrics for each micro-batch's record count and latest record time."""
    return df.observe(
        "input",
        F.count(F.lit(1)).alias("records"),
        F.max("record_time").cast("string").alias("newest_record_time"),
    )


def read_progress(spark: SparkSession, home: str) -> DataFrame:
    """Return the recorded commits of the job in ``home``, newest first.

    Times are in UTC. ``offsets_behind`` is available for Kafka topics, and ``backlog_records`` for
    input directories that the job is configured to monitor.
    """
    reports_df = spark.read.schema(_PROGRESS_SCHEMA).json(f"{home}/{_PROGRESS_FOLDER}")
    duration_ms = F.col("durationMs.triggerExecution")
    start_time = F.col("timestamp").cast("timestamp_ntz")
    input_metrics = F.col("observedMetrics.input")
    offset_lags = F.col("sources.metrics.maxOffsetsBehindLatest").cast("array<bigint>")

    cumulative_records = F.sum(input_metrics["records"]).over(
        Window.partitionBy("name").orderBy("batchId")
    )

    def sum_state_metric(metric: str) -> Column:
        zero = F.lit(0).cast("bigint")
        return F.aggregate(f"stateOperators.{metric}", zero, lambda acc, x: acc + x)

    return reports_df.select(
        F.replace("name", F.lit(f"{home}/")).alias("query_name"),
        F.col("batchId").alias("batch_id"),
        F.timestamp_add("MILLISECOND", duration_ms, start_time).alias("commit_time"),
        duration_ms.alias("duration_millis"),
        input_metrics["records"].alias("input_records"),
        input_metrics["newest_record_time"]
        .cast("timestamp_ntz")
        .alias("newest_record_time"),
        F.array_max(offset_lags).alias("offsets_behind"),
        (F.col("recordsInFolder") - cumulative_records).alias("backlog_records"),
        sum_state_metric("numRowsTotal").alias("state_rows"),
        sum_state_metric("numRowsUpdated").alias("state_rows_updated"),
        sum_state_metric("memoryUsedBytes").alias("state_bytes"),
    ).orderBy(F.desc("commit_time"))


class ProgressLog:
    """Appends each committed batch's progress report to ``home/progress`` while the job waits.

    Spark reports progress after it commits, so a crash in between loses that report. ``input_dirs``
    maps query names to input directories, whose record counts are read from the file footers and
    added to the reports.
    """

    def __init__(self, job: StreamJob, input_dirs: Mapping[str, str]):
        self._job = job
        self._folders = {
            job.path(name): input_dir for name, input_dir in input_dirs.items()
        }
        self._path = job.path(_PROGRESS_FOLDER)
        self._recorded: dict[str, int] = {}
        Location(job.spark, self._path).make_folder()
        job.watchers.append(self._record)

    def read(self) -> DataFrame:
        """Return this job's recorded progress. See :func:`read_progress`."""
        return read_progress(self._job.spark, self._job.home)

    def _record(self) -> None:
        queries = self._job.queries + self._job.followers
        reports = [report for query in queries for report in self._new_reports(query)]
        if reports:
            lines_df = self._job.spark.range(1, numPartitions=1).select(
                F.explode(F.lit(reports))
            )
            lines_df.write.mode("append").text(self._path)

    def _new_reports(self, query: StreamingQuery) -> list[str]:
        last_recorded_id = self._recorded.get(query.name, -1)
        last_progress = query.lastProgress
        if last_progress is None or last_progress.batchId <= last_recorded_id:
            return []
        # Skip idle triggers, which commit nothing and report no ``addBatch`` duration.
        commits = [
            report
            for report in query.recentProgress
            if report.batchId > last_recorded_id and "addBatch" in report.durationMs
        ]
        if not commits:
            return []
        self._recorded[query.name] = commits[-1].batchId
        input_dir = self._folders.get(query.name)
        record_count = (
            read_dump(self._job.spark, input_dir, ENVELOPE_SCHEMA).count()
            if input_dir
            else None
        )
        return [
            json.dumps({**json.loads(report.json), "recordsInFolder": record_count})
            for report in commits
        ]
