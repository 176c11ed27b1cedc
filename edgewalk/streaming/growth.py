"""Compute daily counts of new edges and vertices from a stream of edge observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from edgewalk.operators.edges import drop_null_endpoints
from edgewalk.plans.checkpoints import materialize
from edgewalk.plans.frames import union_all
from edgewalk.sources.stored import StoredTable
from edgewalk.sources.tables import SCHEMAS
from edgewalk.streaming.base import StreamJob

_COUNT_COLUMNS = ("n_sightings", "new_edges", "new_vertices")


class GraphGrowthStream(StreamJob):
    """Tracks ``(seen_on, n_sightings, new_edges, new_vertices)``.

    The first-seen date of every edge and vertex is stored. A late-arriving observation with an
    earlier date decrements the count for the stored date and increments it for the earlier one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._edges = _FirstSeenTable(spark, f"{folder}/edges", ["src", "dst"])
        self._vertices = _FirstSeenTable(spark, f"{folder}/vertices", ["vertex"])
        self._days = StoredTable(
            spark,
            f"{folder}/days",
            "seen_on DATE, n_sightings BIGINT, new_edges BIGINT, new_vertices BIGINT",
        )

    def read(self, reader: DataStreamReader, path: str) -> DataFrame:
        return reader.schema(SCHEMAS["links"]).parquet(path)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        edges = (
            drop_null_endpoints(batch)
            .selectExpr("src", "dst", "date(seen_at) AS seen_on")
            .dropna()
        )
        endpoints = edges.selectExpr("explode(array(src, dst)) AS vertex", "seen_on")
        partial_counts = [
            self._days.read(before=batch_id),
            edges.selectExpr("seen_on", "1", "0", "0"),
            self._edges.record(edges, batch_id).selectExpr(
                "seen_on", "0", "change", "0"
            ),
            self._vertices.record(endpoints, batch_id).selectExpr(
                "seen_on", "0", "0", "change"
            ),
        ]
        by_day = union_all(
            df.toDF("seen_on", *_COUNT_COLUMNS) for df in partial_counts
        ).groupBy("seen_on")
        self._days.replace(
            by_day.agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS]), batch_id
        )

    def result(self) -> DataFrame:
        return self._days.read()


class _FirstSeenTable:
    """Stores the first-seen date of each key."""

    def __init__(self, spark: SparkSession, path: str, key: list[str]):
        schema = ", ".join([*(f"{name} BIGINT" for name in key), "seen_on DATE"])
        self._key = key
        self._table = StoredTable(spark, path, schema, key, {"seen_on": "min(seen_on)"})

    def record(self, observations: DataFrame, batch_id: int) -> DataFrame:
        """Upsert new or earlier first-seen dates and return ``(seen_on, change)`` count deltas."""
        incoming = materialize(
            observations.groupBy(*self._key).agg(F.min("seen_on").alias("seen_on"))
        )
        existing = self._table.look_up(incoming.select(*self._key), batch_id).toDF(
            *self._key, "before"
        )
        joined = incoming.df.join(existing, self._key, "left")
        updates = materialize(joined.filter("before IS NULL OR seen_on < before")).df
        self._table.upsert(updates, batch_id)
        return updates.selectExpr(
            "stack(2, seen_on, 1, before, -1) AS (seen_on, change)"
        ).dropna()
