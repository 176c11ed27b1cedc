"""Streaming jobs that process edge changes and distance requests for a weighted graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from edgewalk.jobs.distances import open_distance_table, store_distances
from edgewalk.jobs.updates import EdgeStore, PathTreeStore
from edgewalk.operators.routing import look_up_distances
from edgewalk.plans.checkpoints import CountedFrame
from edgewalk.sources.arguments import Sources
from edgewalk.sources.stored import StoredTable
from edgewalk.sources.tables import SCHEMAS
from edgewalk.streaming.base import StreamJob


class ChangingDistancesStream(StreamJob):
    """Maintains ``(vertex, distance)`` from a source as edges are inserted, updated and deleted.

    The shortest-path tree is stored with the distances, so each batch recomputes only the
    affected subtrees. ``edges`` and ``source`` are read on the first run only.

    Attributes:
        store: the current edges and the quarantined changes.
    """

    def __init__(
        self, spark: SparkSession, folder: str, edges: DataFrame, source: Sources
    ):
        super().__init__(spark, folder)
        self.store = EdgeStore(spark, folder)
        self.store.initialise(edges)
        self._tree = PathTreeStore(spark, f"{folder}/tree")
        self._tree.initialise(self.store, source)

    def read(self, reader: DataStreamReader, path: str) -> DataFrame:
        return reader.schema(SCHEMAS["road_changes"]).parquet(path)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._tree.repair(self.store, self.store.merge(batch))

    def result(self) -> DataFrame:
        return self._tree.tree().select("vertex", "distance")


class TripAnswerStream(StreamJob):
    """Appends ``(trip_id, status, distance)`` for each trip, using precomputed depot distances.

    ``edges`` and ``depots`` are read on the first run only.
    """

    def __init__(
        self, spark: SparkSession, folder: str, edges: DataFrame, depots: Sources
    ):
        super().__init__(spark, folder)
        path = f"{folder}/distances"
        table = open_distance_table(spark, path)
        distances = (
            table.read() if table.exists() else store_distances(edges, depots, path)
        )
        self._distances = CountedFrame(distances, distances.count())
        self._answers = StoredTable(
            spark, f"{folder}/answers", "trip_id BIGINT, status STRING, distance DOUBLE"
        )

    def read(self, reader: DataStreamReader, path: str) -> DataFrame:
        return reader.schema(SCHEMAS["trips"]).parquet(path)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._answers.append(look_up_distances(batch, self._distances), batch_id)

    def result(self) -> DataFrame:
        return self._answers.read()
