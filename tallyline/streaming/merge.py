"""Stateful operations that Spark's streaming aggregations cannot express."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.operators.fold import KeyedFold
from tallyline.schemas import POSITION_COLUMNS
from tallyline.sinks.batch_log import BATCH_ID
from tallyline.sinks.keyed_table import DELETED, KeyedTable
from tallyline.streaming.job import StreamJob
from tallyline.streaming.stateful import StatefulStep, expand_to_group_keys

_OUT_OF_ORDER_MESSAGE = (
    "Partition %d was folded up to offset %d, but then delivered offset %d"
)


def start_merge(
    job: StreamJob,
    name: str,
    table: KeyedTable,
    df: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame, DataFrame, int], DataFrame],
) -> None:
    """Upsert ``combine(existing_df, prepare(batch_df), batch_id)`` for each micro-batch of ``df``.

    ``existing_df`` holds the table's pre-batch rows for the groups in the prepared batch. They come
    from Spark's state store, which each batch first updates with the previous batch's changes. The
    cost of a batch therefore scales with the affected groups rather than the table size.
    """
    staging_schema = (
        StructType().add("_new", prepare(df).schema).add("_old", table.changes.schema)
    )
    step = StatefulStep(job, f"{name}_state", staging_schema)

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = prepare(batch_df).select(F.struct("*").alias("_new"))
        old_df = table.changes.read_previous(batch_id).select(
            F.struct("*").alias("_old")
        )
        step.put(new_df.unionByName(old_df, allowMissingColumns=True), batch_id)
        step.wait()

    def merge_batch(state_df: DataFrame, batch_id: int) -> None:
        new_df = step.read(batch_id).filter(F.col("_new").isNotNull()).select("_new.*")
        # Cache so that Spark updates its state exactly once, even if ``combine`` reuses these rows.
        state_df.persist().count()
        try:
            existing_df = state_df.join(
                new_df.select(*table.group).distinct(), table.group, "left_semi"
            )
            existing_df = existing_df.select(*table.columns).drop(DELETED)
            table.upsert(combine(existing_df, new_df, batch_id), batch_id)
        finally:
            state_df.unpersist()

    step.start(_get_latest_group_rows(step.stream(), table), merge_batch)
    job.each_batch(name, df, stage_batch)


def start_fold(job: StreamJob, name: str, fold: KeyedFold, df: DataFrame) -> KeyedTable:
    """Start a user-defined fold over a stream that delivers each partition in offset order.

    The full state of each changed key is written to the named output. Fold steps are irreversible,
    so a micro-batch that repeats or precedes an already processed offset fails the job.

    A key that spans multiple partitions is folded in delivery order. Include the partition in the
    key to make the result independent of that order. The fold's observed metrics appear in the
    query progress under ``name``.
    """
    table = job.table(name, fold.result_schema(df), list(fold.key))
    offset_log = job.log(f"{name}_positions", df.select(*POSITION_COLUMNS).schema)

    def apply_steps(
        existing_df: DataFrame, steps_df: DataFrame, batch_id: int
    ) -> DataFrame:
        offset_log.append(
            _advance_offsets(offset_log.read_previous(batch_id), fold.spans(steps_df)),
            batch_id,
        )
        return fold.advance(steps_df, existing_df)

    start_merge(
        job, name, table, fold.admit(df, observation=name), fold.steps, apply_steps
    )
    return table


def _get_latest_group_rows(staged_df: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the latest rows of every group that a staged batch updates or looks up."""
    group_cols = [
        F.coalesce(f"_old.{name}", f"_new.{name}").alias(name) for name in table.group
    ]
    subkey_cols = [f"_old.{name}" for name in table.key if name not in table.group]
    affected_df = expand_to_group_keys(
        staged_df.select(*group_cols, *subkey_cols, "_old"), table.group, table.key
    )
    latest_df = affected_df.groupBy(*table.key).agg(
        F.max_by("_old", f"_old.{BATCH_ID}").alias("_old")
    )
    current_df = latest_df.filter(F.col("_old").isNotNull()).select("_old.*")
    return (
        current_df.filter(~F.col(DELETED)) if DELETED in table.columns else current_df
    )


def _advance_offsets(committed_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Return each partition's last offset after applying the offset ranges in ``ranges_df``.

    The query fails if a range starts at or before its partition's committed offset.
    """
    by_partition = ranges_df.unionByName(
        committed_df, allowMissingColumns=True
    ).groupBy("partition_no")
    first = F.min("first_offset")
    last = F.max("last_offset")
    committed = F.max("record_offset")
    error = F.raise_error(
        F.format_string(_OUT_OF_ORDER_MESSAGE, "partition_no", committed, first)
    )
    offset = F.when(first <= committed, error).otherwise(F.coalesce(last, committed))
    return by_partition.agg(offset.alias("record_offset"))
