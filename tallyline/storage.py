"""File utilities that work on any file system Spark is configured to use."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyline.session import new_run_folder


class Location:
    """A path accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._java = spark._jvm
        self._path = self._java.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def numbered_entries(self, prefix: str = "") -> list[int]:
        """Return N for each directory entry named ``<prefix>N``, in ascending order."""
        apache = self._java.org.apache
        statuses = self._files.globStatus(
            apache.hadoop.fs.Path(self._path, f"{prefix}*")
        )
        paths = apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        # Fetch the listing as "{path,path}" in one JVM call; a loop would need several per entry.
        listing = apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(
            map(int, re.findall(rf"/{prefix}(-?\d+)(?=,\w+:/|\}}\Z)", listing))
        )

    def rename_to(self, target: "Location") -> None:
        """Rename the directory to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self._path} to {target._path}.")

    def set_time(self, epoch_seconds: int) -> None:
        """Set the file's modification time, which Spark uses to order a stream's files."""
        self._files.setTimes(self._path, 1000 * epoch_seconds, -1)

    def discard(self) -> None:
        """Recursively delete a temporary directory created by this run."""
        self._files.delete(self._path, True)

    def discard_at_exit(self) -> None:
        """Mark a temporary directory of this run for deletion when the application exits."""
        self._files.deleteOnExit(self._path)


def write_atomically(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Atomically write ``df`` to a new Parquet directory.

    The data is written to a staging path that Spark's readers ignore, then renamed. Like Spark's
    own streaming checkpoints, this requires a file system with atomic renames.
    """
    spark = df.sparkSession
    staging_path = f"{path.rpartition('/')[0]}/_staging/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(staging_path)
    Location(spark, staging_path).rename_to(Location(spark, path))


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new temporary table in the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint()``, it
    also gives Spark accurate size statistics, so only small results are broadcast in joins.
    """
    spark = df.sparkSession
    temp_dir = new_run_folder(spark, label)
    df.write.parquet(temp_dir)
    Location(spark, temp_dir).discard_at_exit()
    return spark.read.schema(df.schema).parquet(temp_dir)
