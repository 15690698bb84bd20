"""Path utilities for Hadoop-compatible file systems, and scratch space on shared storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class Folder:
    """A local, HDFS or object-store path."""

    spark: SparkSession
    path: str

    def __truediv__(self, child: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{child}")

    def exists(self) -> bool:
        """Return True if a file or directory exists at this path."""
        file_system, hadoop_path = self._resolve()
        return file_system.exists(hadoop_path)

    def is_folder(self) -> bool:
        """Return True if this path is a directory."""
        file_system, hadoop_path = self._resolve()
        return file_system.isDirectory(hadoop_path)

    def is_complete(self) -> bool:
        """Return True if this directory has the `_SUCCESS` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def completed_at(self) -> int:
        """Return when the last Spark write finished, as the `_SUCCESS` marker's modification time in milliseconds."""
        file_system, marker_path = (self / "_SUCCESS")._resolve()
        return file_system.getFileStatus(marker_path).getModificationTime()

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        file_system, hadoop_path = self._resolve()
        if not file_system.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        file_system, hadoop_path = self._resolve()
        return file_system.getContentSummary(hadoop_path).getLength()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None for remote storage such as HDFS or an object store."""
        file_system, hadoop_path = self._resolve()
        uri = file_system.makeQualified(hadoop_path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def touch(self) -> None:
        """Create an empty marker file at this path."""
        self.write_text("")

    def write_text(self, text: str) -> None:
        """Write a small text file at this path."""
        file_system, hadoop_path = self._resolve()
        with closing(file_system.create(hadoop_path)) as stream:
            stream.write(bytearray(text.encode()))

    def read_text(self) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        file_system, hadoop_path = self._resolve()
        if not file_system.exists(hadoop_path):
            return None
        with closing(file_system.open(hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Folder":
        """Create a scratch directory under the shared checkpoint directory, deleted on scope or application exit."""
        folder = cls(
            spark,
            f"{_scratch_scope.get() or _checkpoint_root(spark)}/shelfwise-{purpose}-{uuid.uuid4().hex}",
        )
        file_system, hadoop_path = folder._resolve()
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        return folder

    def _resolve(self):
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )


def materialise(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space as Parquet and read it back.

    Use this for results that are read more than once. Unlike caching, it survives executor
    loss, truncates the lineage, and gives the query planner accurate size statistics.
    """
    spark = df.sparkSession
    path = (Folder.scratch(spark, "stage") / "rows").path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch data on exit. Intended for steps that persist their output elsewhere."""
    folder = Folder.scratch(spark, "scope")
    token = _scratch_scope.set(folder.path)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        file_system, hadoop_path = folder._resolve()
        file_system.delete(hadoop_path, True)


def _checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the system temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return f"file:{tempfile.gettempdir()}"
