"""Count a rollup's input records and quarantine the invalid ones."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.screening import (
    QUARANTINE_COLUMNS,
    INVALID_RECORD_COLUMN,
    filter_valid_records,
    with_invalid_record,
)
from tallyline.session import run_concurrently
from tallyline.sinks.batch_log import BATCH_ID, BatchLog
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.streaming.job import StreamJob
from tallyline.streaming.stateful import StatefulStep

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IntakeOutputs:
    """A job's quarantined records, and one row of input counts per micro-batch."""

    quarantine: BatchLog
    counts: BatchLog

    def totals(self) -> DataFrame:
        """Return one row with each count summed over all micro-batches, defaulting to zero."""
        counts_df = self.counts.read().drop(BATCH_ID)
        return counts_df.agg(
            *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts_df.columns)
        )


@dataclass(frozen=True)
class RollupOutputs:
    """All outputs of a streaming rollup."""

    summaries: KeyedTable
    intake: IntakeOutputs


@dataclass(frozen=True)
class ValidationPolicy:
    """Rules for handling *validated* records: raw records with a ``reason`` set if invalid.

    Attributes:
        set_aside: Predicate that selects the records to quarantine.
        fatal: Failure reasons that fail the job instead.
        prepare: Transforms all records into input rows for the rollup's state, preserving the
            ``reason`` and ``unfit`` columns.
        counts: Aggregate expressions over the prepared rows, keyed by name.
    """

    set_aside: Column
    fatal: Sequence[str]
    prepare: Callable[[DataFrame], DataFrame]
    counts: Mapping[str, Column]

    def apply(self, validated_df: DataFrame) -> DataFrame:
        """Return the prepared rows. A non-null ``unfit`` marks a row for quarantine."""
        return self.prepare(
            with_invalid_record(validated_df, self.set_aside, self.fatal)
        )

    def count(self, prepared_df: DataFrame) -> DataFrame:
        """Aggregate the prepared rows into a single row of counts."""
        zero = F.lit(0).cast("bigint")
        return prepared_df.agg(
            *(F.coalesce(expr, zero).alias(name) for name, expr in self.counts.items())
        )


class IntakeStage:
    """Decodes each micro-batch once for a rollup's state, quarantine and counts.

    All three derive from a single write, so a failed batch leaves no output in any of them. Counts
    are stored by batch ID, so unlike progress events they stay exact after a crash.
    """

    def __init__(
        self,
        job: StreamJob,
        name: str,
        validated_df: DataFrame,
        policy: ValidationPolicy,
    ):
        self._job, self._screening = job, policy
        prepared_df = policy.apply(validated_df)
        quarantine = job.log(
            "quarantine", validated_df.select(*QUARANTINE_COLUMNS).schema
        )
        self.intake = IntakeOutputs(
            quarantine, job.log("input_counts", policy.count(prepared_df).schema)
        )
        self.step = StatefulStep(job, name, prepared_df.schema)

    def admitted(self) -> DataFrame:
        """Return the stream of prepared rows that passed validation."""
        return filter_valid_records(self.step.stream()).drop(INVALID_RECORD_COLUMN)

    def admit(self, validated_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, blocking until all of its writes are committed."""
        self.step.put(self._screening.apply(validated_df), batch_id)
        prepared_df = self.step.read(batch_id)
        invalid_df = prepared_df.filter(
            F.col(INVALID_RECORD_COLUMN).isNotNull()
        ).select(f"{INVALID_RECORD_COLUMN}.*")
        run_concurrently(
            self._job.spark,
            lambda: self.intake.quarantine.append(invalid_df, batch_id),
            lambda: self.intake.counts.append(
                self._screening.count(prepared_df), batch_id
            ),
        )
        if _logger.isEnabledFor(logging.INFO):
            counts = self.intake.counts.read([batch_id]).first()
            _logger.info("Input of %s: %s", self._job.home, counts.asDict())
        self.step.wait()
