"""Queries that apply a dataset's incremental batches in one merge or replay them as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewalk.jobs.updates import EdgeStore, TreeStore
from edgewalk.operators import changes
from edgewalk.plans.checkpoints import make_scratch_path
from edgewalk.sources.replay import split_into_batches, write_text_files
from edgewalk.sources.tables import (
    read_listed_vertices,
    read_table,
    read_min_listed_vertex,
)
from edgewalk.streaming.base import StreamJob
from edgewalk.streaming.distances import ChangingDistancesStream, TripAnswerStream
from edgewalk.streaming.edge_import import EdgeImportStream
from edgewalk.streaming.growth import GraphGrowthStream
from edgewalk.streaming.reachability import ReachabilityStream

# Approximate number of micro-batches used to replay a backlog. Does not affect the results.
REPLAY_BATCHES = 3


def merge_road_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Store ``roads``, merge ``road_changes`` into them and return the resulting edges."""
    store = EdgeStore(spark, make_scratch_path(spark, "roads"))
    store.initialise(read_table(spark, folder, "roads"))
    store.merge(read_table(spark, folder, "road_changes"))
    return store.edges()


def distance_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vertices whose distance from the origin is changed by ``road_changes``."""
    roads = read_table(spark, folder, "roads")
    change_feed = read_table(spark, folder, "road_changes")
    return changes.compute_distance_changes(
        roads, change_feed, read_min_listed_vertex(spark, folder, "origin")
    )


def incremental_bfs_update(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the latest ``links`` batch to the start vertex's stored tree and return the changes."""
    links = read_table(spark, folder, "links")
    is_latest_batch = F.col("batch_no") == F.lit(
        links.agg(F.max("batch_no")).first()[0]
    )
    store = TreeStore(spark, make_scratch_path(spark, "tree"))
    store.initialise(
        links.filter(~is_latest_batch), read_min_listed_vertex(spark, folder, "start")
    )
    return store.add_edges(links, links.filter(is_latest_batch))


def stream_edge_import(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the files of ``edge_lines`` into a table of distinct edges with line counts."""
    file_bucket = F.pmod(F.xxhash64("file_name"), F.lit(REPLAY_BATCHES))
    lines = read_table(spark, folder, "edge_lines")
    batches = (
        lines.filter(file_bucket == batch_index)
        for batch_index in range(REPLAY_BATCHES)
    )
    job = EdgeImportStream(spark, make_scratch_path(spark, "stream"))
    return job.replay(batches, make_scratch_path(spark, "inbox"), write_text_files)


def stream_reachability(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``links``, tracking hops from the ``watch`` vertices and first-reached times."""
    sources = read_listed_vertices(spark, folder, "watch")
    job = ReachabilityStream(spark, make_scratch_path(spark, "stream"), sources)
    return _replay(job, read_table(spark, folder, "links"))


def stream_road_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``road_changes``, keeping the distances from the origin up to date."""
    roads = read_table(spark, folder, "roads")
    origin = read_min_listed_vertex(spark, folder, "origin")
    job = ChangingDistancesStream(
        spark, make_scratch_path(spark, "stream"), roads, origin
    )
    return _replay(job, read_table(spark, folder, "road_changes"))


def stream_graph_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``links``, counting edge events, new edges and new vertices per day."""
    job = GraphGrowthStream(spark, make_scratch_path(spark, "stream"))
    return _replay(job, read_table(spark, folder, "links"))


def stream_trip_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``trips``, looking up each trip in the precomputed depot distances."""
    roads = read_table(spark, folder, "roads")
    depots = read_listed_vertices(spark, folder, "depots")
    job = TripAnswerStream(spark, make_scratch_path(spark, "stream"), roads, depots)
    return _replay(job, read_table(spark, folder, "trips"))


def _replay(job: StreamJob, events: DataFrame) -> DataFrame:
    return job.replay(
        split_into_batches(events, REPLAY_BATCHES),
        make_scratch_path(job.spark, "inbox"),
    )
