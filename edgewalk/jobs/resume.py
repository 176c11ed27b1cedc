"""Restartable jobs that resume interrupted searches from their saved state.

Each job maintains ``progress`` and ``finished`` tables in its directory. When rerun with the same
directory, it resumes from the last complete checkpoint instead of the original state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from edgewalk.functions.weights import is_finite_cost
from edgewalk.operators.bfs import PARENTS, build_hop_graph
from edgewalk.operators.distances import DISTANCES_RULE, build_weighted_graph
from edgewalk.operators.states import (
    get_min_distances,
    get_min_depth_rows,
    split_last_level,
)
from edgewalk.plans.frames import union_all
from edgewalk.plans.search import Search
from edgewalk.sources.stored import StoredTable
from edgewalk.sources.tables import SCHEMAS

DEFAULT_SAVE_INTERVAL = 3

_SEARCH_KEYS = ["search_id"]
_DISTANCES_SCHEMA = "search_id BIGINT, vertex BIGINT, distance DOUBLE"


def resume_bfs(
    edges: DataFrame,
    state_path: str,
    folder: str,
    save_interval: int = DEFAULT_SAVE_INTERVAL,
) -> DataFrame:
    """Resume directed searches from the deepest level of their saved visited sets.

    Saved rows are not revalidated. Returns ``(search_id, vertex, dist, parent)``.
    """
    spark = edges.sparkSession
    schema = SCHEMAS["hop_states"]
    progress_table = StoredTable(spark, f"{folder}/progress", schema)
    result_table = StoredTable(spark, f"{folder}/finished", schema)
    if not progress_table.exists():
        progress_table.replace(
            get_min_depth_rows(
                spark.read.schema(schema).parquet(state_path), _SEARCH_KEYS
            )
        )
    if not result_table.exists():
        previous_levels, frontier = split_last_level(
            progress_table.read(), _SEARCH_KEYS
        )
        with build_hop_graph(edges, directed=True) as graph:
            _run_to_completion(
                Search(graph, PARENTS, frontier, _SEARCH_KEYS, previous_levels),
                progress_table.append,
                save_interval,
            )
        result_table.replace(progress_table.read())
    return result_table.read()


def resume_distances(
    edges: DataFrame,
    state_path: str,
    folder: str,
    save_interval: int = DEFAULT_SAVE_INTERVAL,
) -> DataFrame:
    """Relax saved tentative distances until they converge.

    Every finite distance is relaxed again, because the graph may have changed since a vertex was
    marked as settled. Returns ``(search_id, vertex, distance)``.
    """
    spark = edges.sparkSession
    merge_exprs = {"distance": "min(distance)"}
    progress_table = StoredTable(
        spark,
        f"{folder}/progress",
        _DISTANCES_SCHEMA,
        [*_SEARCH_KEYS, "vertex"],
        merge_exprs,
    )
    result_table = StoredTable(spark, f"{folder}/finished", _DISTANCES_SCHEMA)
    if not progress_table.exists():
        saved_state = spark.read.schema(SCHEMAS["distance_states"]).parquet(state_path)
        progress_table.replace(get_min_distances(saved_state, _SEARCH_KEYS))
    if not result_table.exists():
        frontier = progress_table.read_unmerged().filter(is_finite_cost("distance"))
        with build_weighted_graph(edges) as graph:
            _run_to_completion(
                Search(graph, DISTANCES_RULE, frontier, _SEARCH_KEYS),
                progress_table.upsert,
                save_interval,
            )
        result_table.replace(progress_table.read())
    return result_table.read()


def _run_to_completion(
    search: Search, save: Callable[[DataFrame], None], save_interval: int
) -> None:
    """Run ``search`` to completion, saving new frontier rows every ``save_interval`` steps."""
    while search.active:
        pending_frontiers = []
        next_save_step = search.steps + save_interval
        while search.active and search.steps < next_save_step:
            search.advance()
            pending_frontiers.append(search.frontier.df)
        save(union_all(pending_frontiers))
