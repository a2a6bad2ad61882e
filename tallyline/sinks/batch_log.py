"""An append-only Parquet log that commits each batch id exactly once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyline.storage import Location, write_atomically

BATCH_ID = "batch_id"

# Micro-batch ids start at 0; this id is reserved for seed data loaded before the first one.
SEED_BATCH_ID = -1


class BatchLog:
    """Stores rows in ``batch_id=N`` subfolders, readable as a plain partitioned Parquet table.

    Batches are committed atomically and are immutable once committed. Only a single writer is
    supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = StructType([*schema.fields, StructField(BATCH_ID, LongType())])
        self._last_batch_id: int | None = None

    def batch_ids(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        return Location(self.spark, self.path).numbered_entries(f"{BATCH_ID}=")

    def last_batch_id(self) -> int | None:
        """Return the highest committed id, cached by the single writer to avoid repeated listings."""
        if self._last_batch_id is None:
            self._last_batch_id = max(self.batch_ids(), default=None)
        return self._last_batch_id

    def refuse_going_back(self, batch_id: int) -> None:
        """Raise if a later batch is committed, since this one would be lost or out of order."""
        last_id = self.last_batch_id()
        if last_id is not None and last_id > batch_id:
            raise ValueError(
                f"{self.path} holds batch {last_id}, so it is already past batch {batch_id}. Take a "
                "higher id, or a new home for a job whose checkpoint was lost or set back."
            )

    def folder(self, batch_id: int) -> str:
        """Return the path that a batch is committed to."""
        return f"{self.path}/{BATCH_ID}={batch_id}"

    def size(self, batch_ids: Sequence[int]) -> int:
        """Return the total size in bytes of the given committed batches."""
        return sum(
            Location(self.spark, self.folder(batch_id)).size() for batch_id in batch_ids
        )

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return Location(self.spark, self.folder(batch_id)).exists()

    def append(
        self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Commit ``df`` as the given batch, unless that batch is already committed.

        ``df`` is evaluated either way: a micro-batch that is replayed after a crash must still
        run for Spark to commit its state.
        """
        if self.has(batch_id):
            df.write.format("noop").mode("append").save()
        else:
            self.refuse_going_back(batch_id)
            write_atomically(df, self.folder(batch_id), partition_by)
            self._last_batch_id = batch_id

    def seed(self, df: DataFrame) -> None:
        """Commit ``df`` as the seed batch on a job's first run. Restarts do not evaluate it."""
        if self.last_batch_id() is None:
            self.append(df, SEED_BATCH_ID)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch_id`` column."""
        selected_ids = self.batch_ids() if batch_ids is None else batch_ids
        if not selected_ids:
            null_columns = (
                F.lit(None).cast(f.dataType).alias(f.name)
                for f in self.schema.toNullable()
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, selected_ids)).select(
            *self.schema.names
        )

    def read_previous(self, batch_id: int) -> DataFrame:
        """Read the previous micro-batch. For the first one, return the seed rows, if any."""
        return self.read(
            [batch_id - 1] if batch_id > 0 or self.has(SEED_BATCH_ID) else []
        )


def fingerprint(df: DataFrame) -> DataFrame:
    """Return a single row with the row count and an order-independent checksum of ``df``."""
    hash_inputs = (expr for name in df.columns for expr in (F.isnull(name), name))
    checksum = F.sum(F.xxhash64(*hash_inputs).cast("decimal(38,0)"))
    return df.agg(F.count(F.lit(1)).alias("row_count"), checksum.alias("checksum"))


def require_matching_fingerprint(
    stored: DataFrame, incoming: DataFrame, folder: str
) -> None:
    """Raise if the fingerprints differ: a batch id may be reused only to rerun the same input."""
    if stored.first() != incoming.first():
        raise ValueError(
            f"{folder} was written from other input. Give this a higher batch id."
        )
