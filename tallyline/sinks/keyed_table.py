"""Merge-on-read upserts on plain Parquet: a changelog that resolves to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from tallyline.operators.ranking import latest_per_key
from tallyline.sinks.batch_log import BATCH_ID, SEED_BATCH_ID, BatchLog
from tallyline.storage import Location

# Boolean tombstone column for tables that support deletes; a true value deletes the row's key.
DELETED = "deleted"

DEFAULT_SNAPSHOT_EVERY = 50

# Session config key for the target size of a snapshot bucket.
BUCKET_BYTES_SETTING = "spark.tallyline.table.bucketBytes"
DEFAULT_BUCKET_BYTES = 64 * 2**20

# A new snapshot is written only once changes since the last one exceed this fraction of its size.
_SNAPSHOT_GROWTH_RATIO = 0.1

# Maximum number of lookup values pushed down to Parquet. Larger lookups rely on the join instead.
_MAX_PUSHDOWN_VALUES = 2000


class KeyedTable:
    """A table updated by full-row upserts, with at most one row per key in each batch.

    ``changes`` is the output changelog, so write cost is proportional to the rows changed. Every
    ``snapshot_every`` batches the current rows are also saved as a snapshot, if enough has changed
    to justify it. Reads scan one snapshot plus subsequent batches, however long the job has run,
    and a large table is not rewritten for a small number of changes.

    Rows are looked up by ``group``, a subset of the key columns (all of them by default). Snapshots
    are hash-bucketed on those columns, so a lookup reads only the buckets containing its groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        group: Sequence[str] = (),
        snapshot_every: int = DEFAULT_SNAPSHOT_EVERY,
    ):
        self.spark = spark
        self.key = list(key)
        self.group = list(group or key)
        self.columns = schema.names
        self.snapshot_every = snapshot_every
        self.changes = BatchLog(spark, f"{path}/changes", schema)
        snapshot_schema = (
            StructType([*schema]).add("buckets", "long").add("bucket", "long")
        )
        self.snapshots = BatchLog(spark, f"{path}/snapshots", snapshot_schema)

    def seed(self, df: DataFrame) -> None:
        """Write the table's initial rows, on the first run only."""
        self.changes.seed(df.select(*self.columns))

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Apply one batch of changed rows atomically. Reapplying the latest batch is idempotent."""
        self.changes.refuse_going_back(batch_id)
        self.changes.append(df.select(*self.columns), batch_id)
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            self._renew_snapshot(batch_id)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as of batch ``as_of`` (inclusive)."""
        return self._current(as_of).drop(DELETED)

    def lookup(self, keys_df: DataFrame, as_of: int) -> DataFrame:
        """Return the rows for the groups in ``keys_df``, as of batch ``as_of`` (inclusive).

        For small lookups, predicate pushdown skips non-matching Parquet pages in the changes since
        the last snapshot, so write batches sorted by the group columns. Intended for batch jobs;
        streaming jobs keep their rows in Spark's state store instead, via ``start_merge``.
        """
        return self._current(as_of, keys_df.select(*self.group).distinct()).drop(
            DELETED
        )

    def expired_folders(self) -> list[str]:
        """Return the folders that are no longer needed to read the current rows or to restart.

        They contain only history, and can be archived or deleted once no consumer needs it.
        """
        batch_ids = self.changes.batch_ids()
        # A restart may replay the last batch, which depends on the previous batch's changes.
        snapshot_ids, _ = self._parts(max(batch_ids, default=0) - 1)
        if not snapshot_ids:
            return []
        expired_changes = [
            id_ for id_ in batch_ids[:-2] if SEED_BATCH_ID < id_ <= snapshot_ids[0]
        ]
        expired_snapshots = [
            id_ for id_ in self.snapshots.batch_ids() if id_ < snapshot_ids[0]
        ]
        return [
            *map(self.changes.folder, expired_changes),
            *map(self.snapshots.folder, expired_snapshots),
        ]

    def _parts(self, as_of: int | None) -> tuple[list[int], list[int]]:
        """Return the ids of the latest snapshot, if any, and subsequent batches, up to ``as_of``."""
        snapshot_ids, batch_ids = (
            [id_ for id_ in log.batch_ids() if as_of is None or id_ <= as_of]
            for log in (self.snapshots, self.changes)
        )
        if not snapshot_ids:
            return [], batch_ids
        return snapshot_ids[-1:], [id_ for id_ in batch_ids if id_ > snapshot_ids[-1]]

    def _current(
        self, as_of: int | None, groups_df: DataFrame | None = None
    ) -> DataFrame:
        snapshot_ids, batch_ids = self._parts(as_of)
        df = self.changes.read(batch_ids)
        if snapshot_ids:
            df = df.unionByName(self._read_snapshot(snapshot_ids[0], groups_df))
        if groups_df is not None:
            df = df.filter(self._may_belong(groups_df)).join(
                groups_df, self.group, "left_semi"
            )
        if len(snapshot_ids) + len(batch_ids) > 1:
            df = latest_per_key(df, self.key, F.col(BATCH_ID))
        if DELETED in self.columns:
            df = df.filter(~F.col(DELETED))
        return df.select(*self.columns)

    def _may_belong(self, groups_df: DataFrame) -> Column:
        """Build a Parquet pushdown predicate that matches a superset of the given groups' rows."""
        first_field = groups_df.schema[0]
        if isinstance(first_field.dataType, (StringType, IntegralType)):
            values = [
                row[0]
                for row in groups_df.select(first_field.name).take(
                    _MAX_PUSHDOWN_VALUES + 1
                )
            ]
            if len(values) <= _MAX_PUSHDOWN_VALUES:
                return F.col(first_field.name).isin(values)
        return F.lit(True)

    def _renew_snapshot(self, batch_id: int) -> None:
        snapshot_ids, batch_ids = self._parts(batch_id)
        snapshot_bytes = self.snapshots.size(snapshot_ids)
        change_bytes = self.changes.size(batch_ids)
        if change_bytes <= _SNAPSHOT_GROWTH_RATIO * snapshot_bytes:
            return
        bucket_bytes = int(
            self.spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )
        num_buckets = (snapshot_bytes + change_bytes) // bucket_bytes + 1
        bucket_columns = {
            "buckets": F.lit(num_buckets),
            "bucket": self._bucket(num_buckets),
        }
        # Rebalancing splits a skewed bucket across several tasks.
        snapshot_df = (
            self._current(batch_id)
            .withColumns(bucket_columns)
            .hint("rebalance", "bucket")
        )
        self.snapshots.append(snapshot_df, batch_id, partition_by=list(bucket_columns))

    def _read_snapshot(self, batch_id: int, groups_df: DataFrame | None) -> DataFrame:
        df = self.snapshots.read([batch_id])
        folder = Location(self.spark, self.snapshots.folder(batch_id))
        num_buckets = max(folder.numbered_entries("buckets="), default=1)
        if groups_df is not None and num_buckets > 1:
            # This collects at most one bucket id per snapshot partition to the driver.
            (bucket_ids,) = groups_df.agg(
                F.collect_set(self._bucket(num_buckets))
            ).first()
            df = df.filter(F.col("bucket").isin(bucket_ids))
        return df.drop("buckets", "bucket")

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.group), F.lit(num_buckets))
