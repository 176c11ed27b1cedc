"""Weighted searches from an arbitrarily large table of sites ``(site_id, vertex)``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgewalk.operators.distances import (
    DISTANCES_RULE,
    distances_per_source,
    build_weighted_graph,
)
from edgewalk.plans.rules import Rule
from edgewalk.plans.search import Search
from edgewalk.plans.skew import skew_join


def find_nearest_sites(edges: DataFrame, sites: DataFrame, k: int = 3) -> DataFrame:
    """Rank each vertex's ``k`` nearest sites by distance from the site, then by ``site_id``.

    Returns ``(vertex, site_rank, site_id, distance)``. A site outside a vertex's top ``k`` cannot
    enter another vertex's top ``k`` through it, so the state holds only ``k`` labels per vertex.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    rule = _NearestSitesRule(
        {"site_id": "site_id", **DISTANCES_RULE.offer}, ["distance", "site_id"], k=k
    )
    with build_weighted_graph(edges) as graph:
        nearest = Search(
            graph, rule, _filter_valid_sites(sites).withColumn("distance", F.lit(0.0))
        ).run()
    return _select_top_k_sites(nearest, k).select(
        "vertex", "site_rank", "site_id", "distance"
    )


def compute_site_catchments(
    edges: DataFrame, sites: DataFrame, radius: float
) -> DataFrame:
    """Return ``(site_id, vertex, distance)`` for every vertex within ``radius`` of each site.

    Sites on the same vertex share one search.
    """
    valid_sites = _filter_valid_sites(sites)
    distances = distances_per_source(edges, valid_sites, radius=radius)
    site_sources = valid_sites.withColumnRenamed("vertex", "source")
    return skew_join(distances, site_sources, ["source"], many_to_many=True).select(
        "site_id", "vertex", "distance"
    )


@dataclass(frozen=True)
class _NearestSitesRule(Rule):
    """Keeps labels for the ``k`` nearest sites per vertex instead of a single best label."""

    k: int = 1

    def best(self, labels: DataFrame, key: Sequence[str]) -> DataFrame:
        per_site = labels.groupBy("vertex", "site_id").agg(
            F.min("distance").alias("distance")
        )
        return _select_top_k_sites(per_site, self.k).drop("site_rank")

    def improvements(
        self, candidates: DataFrame, current: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        combined = current.selectExpr("*", "distance AS before").unionByName(
            candidates, allowMissingColumns=True
        )
        per_site = combined.groupBy("vertex", "site_id").agg(
            F.min("distance").alias("distance"), F.min("before").alias("before")
        )
        improved = _select_top_k_sites(per_site, self.k).filter(
            "distance IS DISTINCT FROM before"
        )
        return improved.select(*candidates.columns)

    def latest(self, history: DataFrame, key: Sequence[str]) -> DataFrame:
        return self.best(history, key)


def _select_top_k_sites(labels: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` sites per vertex. Spark applies the limit per task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("vertex").orderBy("distance", "site_id")
    )
    return labels.withColumn("site_rank", rank).filter(F.col("site_rank") <= k)


def _filter_valid_sites(sites: DataFrame) -> DataFrame:
    return sites.select("site_id", F.col("vertex").cast("bigint")).dropna()
