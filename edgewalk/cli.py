"""Breadth-first search and shortest paths over edge-list files and Parquet tables."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from edgewalk.jobs import bfs, distances, resume, structure, transfer, updates
from edgewalk.plans.checkpoints import materialize
from edgewalk.session import get_session
from edgewalk.sources.arguments import InvalidSourceError
from edgewalk.sources.edge_lists import MalformedLineError, check_files, read_lines
from edgewalk.streaming.edge_import import EdgeImportStream

_ARGUMENTS = {
    "path": {"help": "an edge-list file, or a folder of them"},
    "edges": {"help": "a Parquet table of (src, dst[, weight])"},
    "source": {"help": "a vertex id"},
    "sources": {"help": "vertex ids separated by commas"},
    "runs": {"help": "a Parquet table of (run_name, sources_text)"},
    "state": {"help": "the Parquet table that the stopped searches saved"},
    "changes": {"help": "a Parquet table of edge changes"},
    "output": {"help": "a new folder for the result"},
    "folder": {"help": "the folder of the job's stored tables, the same on every run"},
    "--strict": {
        "action": "store_true",
        "help": "fail on a malformed line instead of skipping it",
    },
    "--weighted": {"action": "store_true", "help": "read a third token as the weight"},
    "--interval": {
        "help": "keep watching, this often (e.g. '1 minute'), instead of stopping"
    },
    "--limit": {
        "type": int,
        "default": distances.DEFAULT_SETTLE_LIMIT,
        "help": "how many vertices to settle (default: %(default)s)",
    },
}


class _CheckFailedError(Exception):
    """Raised when file validation fails, after the report has been printed."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 0, or 1 after reporting an invalid source, line or file."""
    options = vars(_parser().parse_args(argv))
    job = options.pop("job")
    try:
        job(get_session(), **options)
    except (
        InvalidSourceError,
        MalformedLineError,
        transfer.ChangedLineError,
        _CheckFailedError,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="edgewalk", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Callable[..., object], *arg_names: str) -> None:
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])

    add_command("tree", bfs.show_tree, "path", "source", "--strict")
    add_command("forest", bfs.show_forest, "path", "sources", "--strict")
    add_command(
        "directed-tree",
        bfs.export_directed_tree,
        "path",
        "source",
        "output",
        "--strict",
    )
    add_command(
        "directed-trees",
        bfs.export_directed_trees,
        "path",
        "sources",
        "output",
        "--strict",
    )
    add_command("runs", _export_runs, "path", "runs", "output", "--strict")
    add_command("distances", distances.show_distances, "path", "source", "--strict")
    add_command(
        "nearest",
        distances.show_nearest_distances,
        "path",
        "source",
        "--limit",
        "--strict",
    )
    add_command(
        "distance-vector",
        distances.export_distance_vector,
        "path",
        "source",
        "output",
        "--strict",
    )
    add_command(
        "failure-points", structure.export_failure_points, "path", "output", "--strict"
    )
    add_command(
        "dependency-order",
        structure.export_dependency_order,
        "path",
        "output",
        "--strict",
    )
    add_command("resume-bfs", _resume_bfs, "edges", "state", "folder")
    add_command("resume-distances", _resume_distances, "edges", "state", "folder")
    add_command("check", _check, "path", "--weighted")
    add_command("import", _import, "path", "folder", "--weighted")
    add_command("watch", _watch, "path", "folder", "--interval")
    add_command("export", _export_edges, "edges", "output")
    add_command("merge", _merge, "edges", "changes", "folder")
    return parser


def _print_report(report: DataFrame) -> None:
    """Print a report as tab-separated lines, fetching one partition at a time."""
    print(*report.columns, sep="\t")
    for row in report.toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")


def _export_runs(
    spark: SparkSession, path: str, runs: str, output: str, strict: bool
) -> None:
    """Write an undirected BFS forest for each run in the runs table."""
    summary = bfs.export_runs(
        spark, path, spark.read.parquet(runs), output, strict=strict
    )
    _print_report(summary.orderBy("valid", "run_name"))


def _resume_bfs(spark: SparkSession, edges: str, state: str, folder: str) -> None:
    """Resume interrupted breadth-first searches."""
    resume.resume_bfs(spark.read.parquet(edges), state, folder)


def _resume_distances(spark: SparkSession, edges: str, state: str, folder: str) -> None:
    """Resume interrupted shortest-distance searches."""
    resume.resume_distances(spark.read.parquet(edges), state, folder)


def _check(spark: SparkSession, path: str, weighted: bool) -> None:
    """Print a per-file validation report and fail if a strict load would reject any file."""
    report = materialize(check_files(read_lines(spark, path), weighted=weighted)).df
    _print_report(report.orderBy("loadable", "file_name"))
    if rejected_count := report.filter("NOT loadable").count():
        raise _CheckFailedError(
            f"a strict load would refuse {rejected_count} of the files"
        )


def _import(spark: SparkSession, path: str, folder: str, weighted: bool) -> None:
    """Import new lines into a stored edge table and quarantine malformed lines."""
    transfer.EdgeImporter(spark, folder, weighted=weighted).add(read_lines(spark, path))


def _watch(spark: SparkSession, path: str, folder: str, interval: str | None) -> None:
    """Stream new edge-list files into a table of distinct edges."""
    EdgeImportStream(spark, folder).start(path, interval=interval).awaitTermination()


def _export_edges(spark: SparkSession, edges: str, output: str) -> None:
    """Write an edge table as text, with vertices renumbered from 0."""
    transfer.export_compact(spark.read.parquet(edges), output)


def _merge(spark: SparkSession, edges: str, changes: str, folder: str) -> None:
    """Merge a change feed into a stored edge table, initialised from the given edges if missing."""
    store = updates.EdgeStore(spark, folder)
    store.initialise(spark.read.parquet(edges))
    store.merge(spark.read.parquet(changes))
