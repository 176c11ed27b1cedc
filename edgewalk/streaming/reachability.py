"""Incrementally maintain hop counts from source vertices over a stream of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from edgewalk.operators.changes import propagate_added_edges
from edgewalk.operators.edges import drop_null_endpoints
from edgewalk.plans.checkpoints import materialize
from edgewalk.plans.lookup import as_lookup
from edgewalk.plans.rules import Rule
from edgewalk.sources.arguments import Sources, to_sources_df
from edgewalk.sources.stored import StoredTable
from edgewalk.sources.tables import SCHEMAS
from edgewalk.streaming.base import StreamJob

# A path exists as of the maximum batch_no of its edges, and a vertex is reachable as of the
# minimum of that value over all paths. This search and the hop-count search share one loop.
_REACHABILITY_RULE = Rule(
    {"value": "IF(counts_hops, value + 1, greatest(value, batch_no))"}, ["value"]
)
_SEARCH_KEYS = ["counts_hops"]
# Sentinel lower than any batch_no: sources are reachable before any edge arrives.
_MIN_BATCH_NO = f"{-(2**63)}L"


class ReachabilityStream(StreamJob):
    """Tracks ``(vertex, dist, first_batch)`` for every vertex reachable from the sources.

    ``first_batch`` is the lowest ``batch_no`` at which a path existed, regardless of arrival order
    or micro-batch boundaries. Each micro-batch propagates updates from its own edges only.
    """

    def __init__(self, spark: SparkSession, folder: str, sources: Sources):
        super().__init__(spark, folder)
        self._edges = StoredTable(
            spark,
            f"{folder}/edges",
            "src BIGINT, dst BIGINT, batch_no INT",
            key=["src", "dst"],
            merge={"batch_no": "min(batch_no)"},
        )
        self._labels = StoredTable(
            spark,
            f"{folder}/labels",
            "counts_hops BOOLEAN, vertex BIGINT, value BIGINT",
            key=[*_SEARCH_KEYS, "vertex"],
            merge={"value": "min(value)"},
        )
        if not self._labels.exists():
            seed_expr = (
                f"stack(2, true, 0L, false, {_MIN_BATCH_NO}) AS (counts_hops, value)"
            )
            self._labels.replace(
                to_sources_df(spark, sources).distinct().selectExpr("vertex", seed_expr)
            )

    def read(self, reader: DataStreamReader, path: str) -> DataFrame:
        return reader.schema(SCHEMAS["links"]).parquet(path)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        min_batch_no = F.min("batch_no").alias("batch_no")
        added_edges = materialize(
            drop_null_endpoints(batch).groupBy("src", "dst").agg(min_batch_no)
        )
        self._edges.upsert(added_edges.df)
        edges, labels = (
            as_lookup(table.read_unmerged()) for table in (self._edges, self._labels)
        )
        label_updates = propagate_added_edges(
            edges, labels, _REACHABILITY_RULE, added_edges, _SEARCH_KEYS
        )
        if label_updates.rows:
            self._labels.upsert(label_updates.df)

    def result(self) -> DataFrame:
        first_batch = (
            f"int(nullif(min(value) FILTER (WHERE NOT counts_hops), {_MIN_BATCH_NO}))"
        )
        return (
            self._labels.read_unmerged()
            .groupBy("vertex")
            .agg(
                F.expr("min(value) FILTER (WHERE counts_hops)").alias("dist"),
                F.expr(first_batch).alias("first_batch"),
            )
        )
