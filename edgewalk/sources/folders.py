"""Hadoop FileSystem operations that Spark's readers and writers do not expose."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class Folder:
    """A folder on any file system that Spark supports: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._locate("").getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists."""
        return self._system.exists(self._locate(name))

    def entries(self, name: str = "") -> list[str]:
        """List the entry names in this folder or its subfolder ``name``; empty if it is missing."""
        if not self.has(name):
            return []
        statuses = self._system.listStatus(self._locate(name))
        return sorted(status.getPath().getName() for status in statuses)

    def size(self, name: str) -> int:
        """Return the total size in bytes of the subfolder ``name``."""
        return self._system.getContentSummary(self._locate(name)).getLength()

    def write(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as Parquet to the new subfolder ``name``, with a ``_SUCCESS`` marker."""
        df.write.option(_SUCCESS_MARKER_KEY, True).parquet(f"{self.path}/{name}")

    def is_complete(self, name: str) -> bool:
        """Return whether a :meth:`write` to the subfolder ``name`` completed successfully."""
        return self.has(f"{name}/_SUCCESS")

    def _locate(self, name: str):
        return self._path_class(f"{self.path}/{name}")
