"""Breadth-first search jobs over edge-list files.

Sources are passed as raw command-line strings; an invalid one raises ``InvalidSourceError`` before
any file is read. With ``strict``, a malformed line raises ``MalformedLineError``. The ``output``
directory must not already exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewalk.operators.bfs import bfs_forest, bfs_forests, bfs_per_source, bfs_tree
from edgewalk.operators.results import nearest_by_hops, to_coo
from edgewalk.sources.arguments import parse_source, parse_sources, parse_sources_column
from edgewalk.sources.edge_lists import read_edges


def show_tree(
    spark: SparkSession, path: str, source: str, *, strict: bool = False
) -> DataFrame:
    """Build an undirected BFS tree from one source; print its depth and nearest vertices."""
    root = parse_source(source)
    return _show(bfs_tree(_read(spark, path, strict), root))


def show_forest(
    spark: SparkSession, path: str, sources: str, *, strict: bool = False
) -> DataFrame:
    """Build an undirected forest from comma-separated sources; print depth and nearest vertices."""
    roots = parse_sources(sources)
    return _show(bfs_forest(_read(spark, path, strict), roots))


def export_directed_tree(
    spark: SparkSession, path: str, source: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Write the directed BFS tree of one source. The source is its own parent."""
    root = parse_source(source)
    return _export(
        to_coo(bfs_tree(_read(spark, path, strict), root, directed=True)), output
    )


def export_directed_trees(
    spark: SparkSession, path: str, sources: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Write a directed BFS tree for each position in a comma-separated list of sources."""
    roots = parse_sources(sources)
    return _export(
        to_coo(bfs_per_source(_read(spark, path, strict), roots), roots), output
    )


def export_runs(
    spark: SparkSession,
    path: str,
    runs: DataFrame,
    output: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write an undirected forest per ``(run_name, sources_text)`` row, partitioned by run name.

    The files are read once and all runs share one traversal loop. Returns
    ``(run_name, valid, n_sources, reached, max_dist, sum_dist)``; a run with invalid sources
    has null metrics and does not block the other runs.
    """
    parsed_runs = runs.select(
        "run_name", parse_sources_column(F.col("sources_text")).alias("sources")
    )
    parsed_runs = parsed_runs.withColumn("valid", F.forall("sources", F.isnotnull))
    roots = parsed_runs.filter("valid").select(
        "run_name", F.explode("sources").alias("vertex")
    )
    forests = bfs_forests(_read(spark, path, strict), roots, ["run_name"])
    forests.write.partitionBy("run_name").parquet(output)
    run_metrics = forests.groupBy("run_name").agg(
        F.count_if(F.col("dist") == 0).alias("n_sources"),
        F.count("*").alias("reached"),
        F.max("dist").alias("max_dist"),
        F.sum("dist").alias("sum_dist"),
    )
    return parsed_runs.select("run_name", "valid").join(run_metrics, "run_name", "left")


def _read(spark: SparkSession, path: str, strict: bool) -> DataFrame:
    return read_edges(spark, path, on_malformed="fail" if strict else "drop")


def _report_depth(tree: DataFrame) -> None:
    print(f"Greatest depth: {tree.agg(F.max('dist')).first()[0]}")


def _show(tree: DataFrame) -> DataFrame:
    _report_depth(tree)
    nearest_by_hops(tree).show(truncate=False)
    return tree


def _export(coo_df: DataFrame, output: str) -> DataFrame:
    coo_df.write.parquet(output)
    output_df = coo_df.sparkSession.read.schema(coo_df.schema).parquet(output)
    _report_depth(output_df)
    return output_df
