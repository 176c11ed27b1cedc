"""Base class for streaming jobs with a file source, a state folder and restartable batches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and result tables under ``folder``.

    State is stored in tables with no watermark, so late rows are never dropped. On restart, Spark
    retries the unfinished micro-batch with the same id, so :meth:`process` must be idempotent,
    even after a partial run.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def read(self, reader: DataStreamReader, path: str) -> DataFrame:
        """Return a streaming DataFrame over the files under ``path``."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(
        self, path: str, files_per_batch: int | None = None, interval: str | None = None
    ) -> StreamingQuery:
        """Poll ``path`` every ``interval``; if unset, process the available files and stop."""
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default, Spark ignores files more than a week older than the newest file.
        reader = reader.option("maxFileAge", "36500d")
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.read(reader, path)
            .writeStream.foreachBatch(self.process)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.folder}/offsets").start()

    def catch_up(self, path: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all unprocessed files in ``path`` and return the result."""
        self.start(path, files_per_batch).awaitTermination()
        return self.result()

    def replay(
        self,
        batches: Iterable[DataFrame],
        input_path: str,
        write: Callable[[DataFrame, str], None] = lambda df, path: df.write.parquet(
            path
        ),
    ) -> DataFrame:
        """Write each batch to a new subfolder of ``input_path`` and process it before the next."""
        for index, batch in enumerate(batches):
            write(batch, f"{input_path}/delivery-{index}")
            self.start(input_path).awaitTermination()
        return self.result()
