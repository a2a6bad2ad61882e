"""Manage streaming queries that share a home directory and start and stop together."""

import signal
import threading
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyline.session import temporary_defaults, new_run_folder, temporary_settings
from tallyline.sinks.batch_log import BatchLog
from tallyline.sinks.keyed_table import DEFAULT_SNAPSHOT_EVERY, KeyedTable

COUNT_STATE_ROWS_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
)

# Default settings for streaming queries. Values set on the session take precedence.
STREAM_DEFAULTS = {
    # Rollup state never expires, so keep it off-heap and upload only its changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a lookup on every write.
    COUNT_STATE_ROWS_SETTING: "false",
    # With isolation, each query would recompile its code and start its own Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
}

_POLL_SECONDS = 0.2
_SHUTDOWN_GRACE_SECONDS = 20
_STARTING = threading.Lock()


@dataclass(frozen=True)
class AppendOnlyTable:
    """A directory written by Spark's built-in exactly-once file sink."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the rows of all committed micro-batches."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )


@dataclass(frozen=True)
class StreamJob:
    """Runs queries that write to ``home/<name>`` and checkpoint to ``home/checkpoints/<name>``.

    Starting the same queries with the same ``home`` resumes them. Without an ``interval``, they
    process the available input and terminate. With one, such as ``"5 seconds"``, they trigger at
    that interval until stopped. Exiting a ``with`` block waits for termination in both cases. If
    one query fails, the others are stopped and the error is raised.

    Attributes:
        snapshot_every: Number of batches between snapshots of a keyed output.
        settings: Spark settings required by this job's queries, overriding the session's.
        queries: The queries started so far that read the job's input.
        followers: Downstream queries fed by ``queries``. They have no trigger interval of their
            own and stop with the upstream queries.
        watchers: Callbacks invoked repeatedly while the job waits, and once more when it ends.
        stop_requested: Set this from any thread to stop the job gracefully.
    """

    spark: SparkSession
    home: str
    interval: str | None = None
    snapshot_every: int = DEFAULT_SNAPSHOT_EVERY
    settings: Mapping[str, str] = field(default_factory=dict)
    queries: list[StreamingQuery] = field(default_factory=list)
    followers: list[StreamingQuery] = field(default_factory=list)
    watchers: list[Callable[[], None]] = field(default_factory=list)
    stop_requested: threading.Event = field(default_factory=threading.Event)

    @classmethod
    def one_off(cls, spark: SparkSession, label: str) -> "StreamJob":
        """Create a job in a new temporary directory that reads its input once from the start."""
        return cls(spark, new_run_folder(spark, label))

    def part(self, name: str) -> "StreamJob":
        """Return a view of this job that stores its files in a subdirectory."""
        return replace(self, home=self.path(name))

    def with_settings(self, settings: Mapping[str, str]) -> "StreamJob":
        """Return a view of this job whose queries start with additional Spark settings."""
        return replace(self, settings={**self.settings, **settings})

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.home}/{name}"

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the named query's offsets and state."""
        return self.path(f"checkpoints/{name}")

    def log(self, name: str, schema: StructType) -> BatchLog:
        """Return the named output as a batch log."""
        return BatchLog(self.spark, self.path(name), schema)

    def table(
        self,
        name: str,
        schema: StructType,
        key_cols: Sequence[str],
        group: Sequence[str] = (),
    ) -> KeyedTable:
        """Return the named output as a keyed table."""
        return KeyedTable(
            self.spark, self.path(name), schema, key_cols, group, self.snapshot_every
        )

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> AppendOnlyTable:
        """Start appending a stream to the named output."""
        writer = df.writeStream.format("parquet").option("path", self.path(name))
        self._start(name, writer.partitionBy(*partition_by))
        return AppendOnlyTable(self.spark, self.path(name), df.schema)

    def upsert(
        self, name: str, changes_df: DataFrame, key_cols: Sequence[str]
    ) -> KeyedTable:
        """Start upserting the changed rows of a streaming aggregation into the named output."""
        table = self.table(name, changes_df.schema, key_cols)
        self.each_batch(name, changes_df, table.upsert)
        return table

    def each_batch(
        self,
        name: str,
        changes_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
    ) -> None:
        """Start passing micro-batches to ``batch_handler``. A restart may replay the last batch."""
        self._start(
            name,
            changes_df.writeStream.outputMode("update").foreachBatch(batch_handler),
        )

    def follow(
        self,
        name: str,
        changes_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Like :meth:`each_batch`, but for a stream fed by another query in this job."""
        writer = changes_df.writeStream.outputMode("update").foreachBatch(batch_handler)
        self.followers.append(self._launch(name, writer))
        return self.followers[-1]

    def catch_up(self) -> None:
        """Block until the running queries have committed all currently available input."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self) -> None:
        """Block until all queries terminate or a stop is requested, calling the watchers."""
        while not self.stop_requested.is_set():
            terminated = [
                query.awaitTermination(_POLL_SECONDS) for query in self.queries
            ]
            self._call_watchers()
            if all(terminated):
                return
        self._finish_running_batches()
        self._call_watchers()

    @contextmanager
    def stopping_on_signals(self) -> Iterator[None]:
        """Treat SIGINT and SIGTERM as stop requests within the block. Main thread only."""
        previous_handlers = {
            signum: signal.signal(signum, lambda *_: self.stop_requested.set())
            for signum in (signal.SIGINT, signal.SIGTERM)
        }
        try:
            yield
        finally:
            for signum, handler in previous_handlers.items():
                signal.signal(signum, handler)

    def __enter__(self) -> "StreamJob":
        return self

    def __exit__(self, exc_type, *_) -> None:
        try:
            if exc_type is None:
                self.wait()
        finally:
            for query in self.queries + self.followers:
                query.stop()

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        self.queries.append(self._launch(name, writer.trigger(**trigger)))

    def _launch(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        # A query copies the session's settings on startup, so queries must start one at a time.
        with (
            _STARTING,
            temporary_defaults(self.spark, STREAM_DEFAULTS),
            temporary_settings(self.spark, self.settings),
        ):
            return writer.start(
                queryName=self.path(name), checkpointLocation=self.checkpoint(name)
            )

    def _call_watchers(self) -> None:
        for watcher in self.watchers:
            watcher()

    def _finish_running_batches(self) -> None:
        """Stop each query between batches if possible. Interrupted batches replay on restart."""
        deadline = time.monotonic() + _SHUTDOWN_GRACE_SECONDS
        for query in self.queries:
            while query.isActive and query.status["isTriggerActive"]:
                if time.monotonic() > deadline:
                    break
                time.sleep(_POLL_SECONDS / 10)
            query.stop()
