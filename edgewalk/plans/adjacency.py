"""Edge tables cached for the repeated frontier joins of a search."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewalk.plans import skew
from edgewalk.plans.checkpoints import CountedFrame, materialize
from edgewalk.plans.lookup import LISTED_KEYS, Lookup, filter_by_key_values
from edgewalk.plans.partitioned import FixedPartitions

# Target the minimum partition size until every core has a partition, then grow up to the maximum.
MIN_BYTES_PER_PARTITION = 1 << 20
MAX_BYTES_PER_PARTITION = 128 << 20
# Collecting frontier vertices for an IN filter costs a Spark job, so only do it when each
# partition has at least this many edges per frontier vertex.
EDGES_PER_LISTED_VERTEX = 50_000


class Graph(ABC):
    """Base class that provides frontier expansion and state partitioning for a search.

    Attributes:
        symmetric: whether every edge is assumed to have a reverse edge. Not validated.
        sparkSession: mirrors the DataFrame attribute so a prepared graph can be used in its place.
    """

    symmetric = False

    def __init__(self, spark: SparkSession, size_in_bytes: int = 0):
        self.sparkSession = spark
        self._layout = FixedPartitions(spark, self._partitions_for(size_in_bytes))

    @property
    def partitions(self) -> int:
        """The number of shuffle partitions used by each step."""
        return self._layout.count

    @abstractmethod
    def expand(
        self, frontier: CountedFrame, rows_per_vertex: int | None = None
    ) -> DataFrame:
        """Join each frontier row to the outgoing edges of its ``vertex``.

        ``rows_per_vertex`` is an upper bound on the frontier rows per vertex. If that many rows
        could overload a task, skewed frontier vertices are also detected and salted.
        """

    def checkpoint(self, df: DataFrame) -> CountedFrame:
        """Execute one step and checkpoint the result using the graph's partition count."""
        return self._layout.checkpoint(df)

    def make_room(self, state: CountedFrame) -> bool:
        """Increase the partition count if the estimated size of ``state`` needs at least double."""
        required_partitions = self._partitions_for(_estimate_size_in_bytes(state))
        if required_partitions < 2 * self.partitions:
            return False
        self._layout = FixedPartitions(self.sparkSession, required_partitions)
        return True

    def _partitions_for(self, size_in_bytes: int) -> int:
        cores = self.sparkSession.sparkContext.defaultParallelism
        usable_cores = min(cores, math.ceil(size_in_bytes / MIN_BYTES_PER_PARTITION))
        return max(2, usable_cores, math.ceil(size_in_bytes / MAX_BYTES_PER_PARTITION))


class Adjacency(Graph):
    """Cached edges ``(src, dst, ...)`` for frontier joins. Use as a context manager.

    Small frontiers use a broadcast join, and very small ones also prune cached batches by vertex.
    The first large frontier repartitions the edges by ``src``, salting high-degree vertices.
    After that, only frontiers are shuffled, regardless of the number of steps. Any number of
    searches can share the cache within the ``with`` block.

    Args:
        edges: edges with non-null endpoints. Checkpointed unless already a ``CountedFrame``.
        symmetric: whether every edge is assumed to have a reverse edge. Not validated.
    """

    def __init__(self, edges: DataFrame | CountedFrame, *, symmetric: bool = False):
        self.edges, self.size = counted_edges = materialize(edges)
        super().__init__(
            self.edges.sparkSession, _estimate_size_in_bytes(counted_edges)
        )
        self.symmetric = symmetric
        self._cached: DataFrame | None = None
        self._hubs: skew.HotKeys | None = None
        self._partitioned_into = self._users = 0

    def __enter__(self) -> Adjacency:
        self._users += 1
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._users -= 1
        if not self._users:
            self._release()

    def reused(self, *, directed: bool) -> Adjacency:
        """Return this graph for reuse, validating that it supports the ``directed`` setting."""
        if not (directed or self.symmetric):
            raise ValueError(
                "a graph prepared as directed cannot be searched without direction"
            )
        return self

    def expand(
        self, frontier: CountedFrame, rows_per_vertex: int | None = None
    ) -> DataFrame:
        if skew.can_broadcast(frontier):
            if self._cached is None:
                self._cache(self.edges.sortWithinPartitions("src"))
            edges = self._cached
            if frontier.rows <= min(
                LISTED_KEYS, self.size / self.partitions / EDGES_PER_LISTED_VERTEX
            ):
                edges = filter_by_key_values(
                    edges, frontier.df.selectExpr("vertex AS src")
                )
            return edges.join(F.broadcast(frontier.df), F.expr("src = vertex"))

        hot_edge_keys = self._partition_by_source()
        edges, join_keys = self._cached, ["src"]
        frontier_df = frontier.df.withColumnRenamed("vertex", "src")
        if min(frontier.rows, rows_per_vertex or frontier.rows) > skew.SHARD_ROWS:
            if hot_frontier_keys := skew.HotKeys.find(frontier_df, ["src"]):
                frontier_df = hot_frontier_keys.split(frontier_df, ["src"], "_lane")
                edges = hot_frontier_keys.replicate(edges, ["src"], "_lane")
                join_keys.append("_lane")
        if hot_edge_keys:
            frontier_df = hot_edge_keys.replicate(frontier_df, ["src"], "_shard")
            join_keys.append("_shard")
        return edges.join(frontier_df, join_keys)

    def _partition_by_source(self) -> skew.HotKeys:
        if self._hubs is None:
            self._hubs = skew.HotKeys.find(self.edges, ["src"])
        if self._partitioned_into != self.partitions:
            edges, key = self.edges, ["src"]
            if self._hubs:
                edges = self._hubs.split(edges, key, "_shard")
                key = ["src", "_shard"]
            self._cache(
                edges.repartition(self.partitions, *key).sortWithinPartitions(*key)
            )
            self._partitioned_into = self.partitions
        return self._hubs

    def _cache(self, edges: DataFrame) -> None:
        self._release()
        self._cached = self._layout.persist(edges)

    def _release(self) -> None:
        if self._cached is not None:
            self._cached.unpersist()


# An edge DataFrame or a prepared graph.
Edges = DataFrame | Adjacency


class StoredAdjacency(Adjacency):
    """Adjacency that looks up stored edges by ``src`` at each step while frontiers are small.

    Skipping upfront preparation suits incremental updates to a much larger graph. However, each
    lookup sends its keys through the driver, so the first frontier too large to broadcast
    materializes the full edge table for the rest of the ``with`` block.
    """

    def __init__(self, edges: Lookup):
        super().__init__(CountedFrame(edges(None).limit(0), 0))
        self._stored: Lookup | None = edges

    def expand(
        self, frontier: CountedFrame, rows_per_vertex: int | None = None
    ) -> DataFrame:
        if self._stored and skew.can_broadcast(frontier):
            sources = CountedFrame(
                frontier.df.withColumnRenamed("vertex", "src"), frontier.rows
            )
            return skew.skew_join(self._stored(sources.select("src")), sources, ["src"])
        if self._stored:
            self.edges, self.size = counted_edges = materialize(self._stored(None))
            self.make_room(counted_edges)
            self._stored = None
        return super().expand(frontier, rows_per_vertex)


def _estimate_size_in_bytes(table: CountedFrame) -> int:
    """Estimate size assuming fixed-width rows: 8 bytes per column plus 8 for the null bitmap."""
    return table.rows * 8 * (len(table.df.columns) + 1)
