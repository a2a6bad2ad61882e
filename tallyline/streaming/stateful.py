"""Use Spark's state store on micro-batch rows that were prepared with batch operators.

A single streaming plan cannot sort rows or send decoded rows to a second sink. ``foreachBatch``
allows both, but is stateless. :class:`StatefulStep` combines the two: each micro-batch stages its
prepared rows, and a downstream query runs a streaming aggregation over them.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.sinks.batch_log import BATCH_ID, SEED_BATCH_ID
from tallyline.storage import Location
from tallyline.streaming.distinct import CHAINED_AGGREGATE_SETTINGS
from tallyline.streaming.job import StreamJob

_STATE_QUERY_SETTINGS = {
    **CHAINED_AGGREGATE_SETTINGS,
    "spark.sql.streaming.pollingDelay": "50ms",
}


class StatefulStep:
    """A streaming aggregation that processes staged batches one at a time, each exactly once.

    The caller waits for each batch before committing. After a crash, only the latest batch can
    therefore be incomplete, and Spark replays only that one. To keep the staging area small, the
    step deletes the directory it wrote for a batch once the next batch is staged.
    """

    def __init__(self, job: StreamJob, name: str, schema: StructType):
        self._job = job
        self._name = name
        self._schema = schema
        self._inbox = job.log(f"in_transit/{name}", schema)
        self._batch_id = self._inbox.last_batch_id()
        self._own_folder: Location | None = None
        Location(job.spark, self._inbox.path).make_folder()

    def stream(self) -> DataFrame:
        """Return the stream of staged rows on which to define the aggregation."""
        # Spark tolerates deletion during listing for glob matches, but not for subdirectories.
        batch_glob = f"{self._inbox.path}/{BATCH_ID}=*"
        reader = self._job.spark.readStream.option("recursiveFileLookup", True)
        return reader.schema(self._schema).parquet(batch_glob)

    def start(
        self, changes_df: DataFrame, batch_handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Start passing each batch's updated aggregate rows and its ID to ``batch_handler``."""

        def validate_and_handle(batch_df: DataFrame, state_batch_id: int) -> None:
            if state_batch_id < self._batch_id:
                raise ValueError(
                    f"The state in {self._job.checkpoint(self._name)} lacks batches before "
                    f"{self._batch_id}. A job whose checkpoint was lost needs a new home."
                )
            batch_handler(batch_df, self._batch_id)

        job = self._job.with_settings(_STATE_QUERY_SETTINGS)
        self._query = job.follow(self._name, changes_df, validate_and_handle)

    def seed(self, df: DataFrame) -> None:
        """Load ``df`` as the initial state, on the job's first start only."""
        if self._batch_id is None:
            self.put(df, SEED_BATCH_ID)
        self.wait()

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is already staged, meaning the caller is replaying it."""
        return self._inbox.has(batch_id)

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Stage a batch unless it is already staged. Missing columns are null."""
        self._inbox.refuse_going_back(batch_id)
        is_new, self._batch_id = not self.has(batch_id), batch_id
        self._inbox.append(df, batch_id)
        if is_new:
            if self._own_folder:
                self._own_folder.discard()
            self._own_folder = Location(self._job.spark, self._inbox.folder(batch_id))

    def read(self, batch_id: int) -> DataFrame:
        """Read the staged rows for ``batch_id``, which must be the latest batch."""
        return self._inbox.read([batch_id]).drop(BATCH_ID)

    def wait(self) -> None:
        """Block until the latest batch is processed and committed to state; raise on failure."""
        self._query.processAllAvailable()


def expand_to_group_keys(
    df: DataFrame, group_cols: Sequence[str], key_cols: Sequence[str]
) -> DataFrame:
    """Add a null-padded row for every key ever seen in the groups that a micro-batch affects.

    An aggregation by ``key_cols`` that ignores nulls then emits all rows of those groups, changed
    or not, while keeping one state row per key. Only a group's key list is stored in a single row.
    """
    subkey_cols = [name for name in key_cols if name not in group_cols]
    if not subkey_cols:
        return df
    group_keys_df = df.groupBy(*group_cols).agg(
        F.collect_set(F.struct(*subkey_cols)).alias("members")
    )
    return df.unionByName(
        group_keys_df.select(*group_cols, F.inline("members")), allowMissingColumns=True
    )
