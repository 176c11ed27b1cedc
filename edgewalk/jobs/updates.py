"""Stored edge tables and parent trees that are updated incrementally as the graph changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgewalk.operators.bfs import bfs_forest
from edgewalk.operators.changes import (
    extend_bfs_tree,
    is_valid_change,
    compute_shortest_path_repairs,
    get_latest_changes,
)
from edgewalk.operators.distances import shortest_path_tree
from edgewalk.operators.edges import dedupe_edges, filter_traversable_edges
from edgewalk.plans.adjacency import Adjacency
from edgewalk.plans.checkpoints import CountedFrame, materialize
from edgewalk.plans.lookup import as_lookup
from edgewalk.sources.arguments import Sources
from edgewalk.sources.stored import StoredTable

_CHANGE_COLUMNS = ("src", "dst", "change_kind", "weight", "changed_at")


class EdgeStore:
    """A stored table of weighted edges, updated by merging change feeds.

    Each edge records its latest change, and a deleted edge is kept as a tombstone with a null
    weight, so late or duplicate changes cannot overwrite newer ones or restore a deleted edge.

    Attributes:
        quarantine: invalid changes, deduplicated by ``change_id``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        latest_expr = "max((changed_at, change_id, weight))"
        self._table = StoredTable(
            spark,
            f"{folder}/edges",
            "src BIGINT, dst BIGINT, weight DOUBLE, changed_at TIMESTAMP_NTZ, change_id BIGINT",
            key=["src", "dst"],
            merge={
                name: f"{latest_expr}.{name}"
                for name in ("weight", "changed_at", "change_id")
            },
        )
        self.quarantine = StoredTable(
            spark,
            f"{folder}/quarantine",
            "change_id BIGINT, src BIGINT, dst BIGINT, change_kind STRING, weight DOUBLE, "
            "changed_at TIMESTAMP_NTZ",
            key=["change_id"],
            merge={name: f"max({name})" for name in _CHANGE_COLUMNS},
        )

    def initialise(self, edges: DataFrame) -> None:
        """Store the minimum-weight traversable edge per pair, unless the table already exists."""
        if not self._table.exists():
            null_change_cols = ["NULL AS changed_at", "NULL AS change_id"]
            self._table.replace(
                dedupe_edges(filter_traversable_edges(edges)).selectExpr(
                    "*", *null_change_cols
                )
            )

    def merge(self, changes: DataFrame) -> DataFrame:
        """Upsert a change feed and return the ``(src, dst)`` keys of its valid changes."""
        latest_changes = materialize(get_latest_changes(changes)).df
        self.quarantine.upsert(
            changes.filter(~is_valid_change()).dropDuplicates(["change_id"])
        )
        self._table.upsert(latest_changes)
        return latest_changes.select("src", "dst")

    def edges(self) -> DataFrame:
        """Return ``(src, dst, weight, change_id)``; ``change_id`` is null for unmodified edges."""
        return self._table.read().filter("weight IS NOT NULL").drop("changed_at")

    def look_up(self, endpoints: CountedFrame | None) -> DataFrame:
        """Return ``(src, dst, weight)`` for edges matching the given ``src``, ``dst`` or both."""
        return self._table.look_up(endpoints).select("src", "dst", "weight").dropna()


class TreeStore:
    """A stored directed BFS tree, updated incrementally as edges are added."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = StoredTable(
            spark,
            folder,
            "vertex BIGINT, dist BIGINT, parent BIGINT",
            key=["vertex"],
            merge={name: f"min((dist, parent)).{name}" for name in ("dist", "parent")},
        )

    def initialise(self, edges: DataFrame, sources: Sources) -> None:
        """Build and store the BFS tree of ``edges``, unless the table already exists."""
        if not self._table.exists():
            self._table.replace(bfs_forest(edges, sources, directed=True))

    def add_edges(self, edges: DataFrame, new_edges: DataFrame) -> DataFrame:
        """Upsert and return the rows changed by ``new_edges``; ``edges`` is the updated graph."""
        updates = materialize(extend_bfs_tree(edges, self._table.look_up, new_edges))
        if updates.rows:
            self._table.upsert(updates.df)
        return updates.df

    def tree(self) -> DataFrame:
        """Return the stored ``(vertex, dist, parent)`` rows."""
        return self._table.read()


class PathTreeStore:
    """A stored shortest-path tree that rewrites only the rows affected by a change.

    The latest ``version`` of a vertex wins. Disconnected vertices are tombstoned with null labels.
    """

    _LABELS = ("distance", "hops", "parent")

    def __init__(self, spark: SparkSession, folder: str):
        self._table = StoredTable(
            spark,
            folder,
            "vertex BIGINT, distance DOUBLE, hops BIGINT, parent BIGINT, version BIGINT",
            key=["vertex"],
            merge={
                name: f"max_by({name}, version)" for name in (*self._LABELS, "version")
            },
        )

    def initialise(self, edge_store: EdgeStore, source: Sources) -> None:
        """Build and store the shortest-path tree, unless the table already exists."""
        if not self._table.exists():
            self._upsert(
                shortest_path_tree(
                    Adjacency(edge_store.edges().drop("change_id")), source
                )
            )

    def repair(self, edge_store: EdgeStore, changed_edges: DataFrame) -> None:
        """Update the tree for changed ``(src, dst)`` pairs already merged into ``edge_store``."""
        tree_edge_lookup = as_lookup(
            self._table.read_unmerged().selectExpr("parent AS src", "vertex AS dst")
        )
        repairs = materialize(
            compute_shortest_path_repairs(
                edge_store.look_up, self._look_up, tree_edge_lookup, changed_edges
            )
        )
        if repairs.rows:
            self._upsert(repairs.df)

    def tree(self) -> DataFrame:
        """Return the stored ``(vertex, distance, hops, parent)`` rows."""
        return self._reached(self._table.read())

    def _look_up(self, vertices: CountedFrame | None) -> DataFrame:
        return self._reached(self._table.look_up(vertices))

    def _reached(self, df: DataFrame) -> DataFrame:
        return df.filter("distance IS NOT NULL").select("vertex", *self._LABELS)

    def _upsert(self, df: DataFrame) -> None:
        self._table.upsert(
            df.selectExpr("*", f"{self._table.next_version()}L AS version")
        )
