"""End-to-end job tests: console and file output, recovery after interruption, and idempotency."""

from datetime import datetime
from math import inf, nan

import pytest

from edgewalk.cli import main
from edgewalk.jobs.bfs import export_runs
from edgewalk.jobs.resume import resume_bfs, resume_distances
from edgewalk.jobs.transfer import ChangedLineError, EdgeImporter, export_compact
from edgewalk.jobs.updates import EdgeStore, TreeStore
from edgewalk.operators.changes import compute_distance_changes
from edgewalk.sources.edge_lists import read_edges
from edgewalk.sources.stored import StoredTable
from edgewalk.sources.tables import SCHEMAS
from tests import brute_force
from tests.brute_force import LINKS_SCHEMA, ROADS_SCHEMA
from tests.comparison import assert_same_rows, rows
from tests.faults import stopped_at_write

CHAIN = [(vertex, vertex + 1, 1.0) for vertex in range(8)]
MONDAY = datetime(2025, 3, 3)
TUESDAY = datetime(2025, 3, 4)


@pytest.fixture
def edge_file(spark, tmp_path):
    # The third line is intentionally malformed.
    path = tmp_path / "edges.txt"
    path.write_bytes(b"12 2\r\n2 3\r\n4;5\r\n-1 3")
    return str(path)


def test_tree_command_reports_depth_and_rows(edge_file, capsys):
    assert main(["tree", edge_file, "12"]) == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "Greatestdepth:3" in stdout
    assert "|12|0|NULL|\n|2|1|12|\n|3|2|2|\n|-1|3|3|" in stdout


def test_nearest_command_reports_count_and_rows(edge_file, capsys):
    assert main(["nearest", edge_file, "12", "--limit", "1"]) == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "Verticesreached:2" in stdout
    assert "|-1|Infinity|\n|2|1.0|\n|3|Infinity|\n|12|0.0|" in stdout


def test_export_commands_write_their_results(spark, edge_file, tmp_path):
    trees_path = str(tmp_path / "trees")
    vector_path = str(tmp_path / "vector")
    assert main(["directed-trees", edge_file, "3, 2", trees_path]) == 0
    assert rows(spark.read.parquet(trees_path)) == [
        (0, 3, 3, 0, 3),
        (1, 2, 2, 0, 2),
        (1, 2, 3, 1, 2),
    ]
    assert main(["distance-vector", edge_file, "2", vector_path]) == 0
    assert rows(spark.read.parquet(vector_path)) == [
        (v, {2: 0, 3: 1}.get(v, inf)) for v in range(13)
    ]


def test_commands_report_invalid_input(edge_file, tmp_path, capsys):
    assert main(["forest", edge_file, "1,,2"]) == 1
    assert "is not a 64-bit integer" in capsys.readouterr().err
    assert (
        main(["directed-tree", edge_file, "12", str(tmp_path / "out"), "--strict"]) == 1
    )
    assert "edges.txt, line 3" in capsys.readouterr().err
    negative_id_file = tmp_path / "negative.txt"
    negative_id_file.write_text("1 2\n-1 2 4\n")
    assert (
        main(
            [
                "distance-vector",
                str(negative_id_file),
                "1",
                str(tmp_path / "out"),
                "--strict",
            ]
        )
        == 1
    )
    assert "negative.txt, line 2" in capsys.readouterr().err


def test_invalid_run_does_not_abort_other_runs(spark, frame, edge_file, tmp_path):
    runs = frame(
        [("ends", "12,-1,12"), ("lone", " 77"), ("typo", "2,x")], SCHEMAS["run_args"]
    )
    assert rows(export_runs(spark, edge_file, runs, str(tmp_path / "runs"))) == [
        ("ends", True, 2, 4, 1, 2),
        ("lone", True, 1, 1, 0, 0),
        ("typo", False, None, None, None, None),
    ]
    assert rows(spark.read.parquet(str(tmp_path / "runs" / "run_name=lone"))) == [
        (77, 0, None)
    ]


def test_interrupted_bfs_resumes_from_last_checkpoint(
    spark, frame, tmp_path, both_plans
):
    saved_state = [
        (1, 0, 0, None),
        (1, 1, 1, 0),
        (1, 1, 4, 9),
        (2, 6, 0, 3),
        (2, 4, 7, None),
    ]
    state_path = str(tmp_path / "state")
    job_dir = str(tmp_path / "job")
    frame([*saved_state, (2, None, 9, 1)], SCHEMAS["hop_states"]).write.parquet(
        state_path
    )
    with stopped_at_write(3):
        resume_bfs(frame(CHAIN, ROADS_SCHEMA), state_path, job_dir)
    progress = StoredTable(spark, f"{job_dir}/progress", SCHEMAS["hop_states"]).read()
    assert rows(progress.filter("search_id = 1"))[-1] == (1, 4, 4, 3)

    expected = [
        (1, 0, 0, None),
        *[(1, vertex, vertex, vertex - 1) for vertex in range(1, 9)],
    ]
    expected += [(2, 4, 7, None), (2, 5, 8, 4), (2, 6, 0, 3)]
    for _attempt in range(2):
        assert (
            rows(resume_bfs(frame(CHAIN, ROADS_SCHEMA), "no longer needed", job_dir))
            == expected
        )


def test_interrupted_distance_search_resumes_from_last_checkpoint(frame, tmp_path):
    saved_state = [
        (1, 0, 0.0, True),
        (1, 2, 50.0, True),
        (1, 99, inf, False),
        (1, 98, nan, False),
    ]
    state_path = str(tmp_path / "state")
    job_dir = str(tmp_path / "job")
    frame(saved_state, SCHEMAS["distance_states"]).write.parquet(state_path)
    with stopped_at_write(3):
        resume_distances(frame(CHAIN, ROADS_SCHEMA), state_path, job_dir)
    result = resume_distances(frame(CHAIN, ROADS_SCHEMA), "no longer needed", job_dir)
    assert rows(result) == [*[(1, vertex, vertex) for vertex in range(9)], (1, 99, inf)]


def test_each_line_is_imported_exactly_once(spark, frame, tmp_path):
    initial_lines = [
        ("a", 1, "1 2 3"),
        ("a", 2, "1 2 3"),
        ("a", 3, "oops"),
        ("a", 4, "# note"),
    ]
    extended_df = frame(
        [*initial_lines, ("a", 5, "5 6"), ("b", 1, "7")], SCHEMAS["edge_lines"]
    )
    importer = EdgeImporter(spark, str(tmp_path), weighted=True)
    importer.add(frame(initial_lines, SCHEMAS["edge_lines"]))
    with stopped_at_write(3):
        importer.add(extended_df)
    for _attempt in range(2):
        assert importer.add(extended_df).count() == 5
        assert rows(importer.edges.read()) == [(1, 2, 3.0), (1, 2, 3.0), (5, 6, 1.0)]
        assert rows(importer.quarantine.read()) == [("a", 3, "oops"), ("b", 1, "7")]


def test_import_handles_out_of_order_overlapping_and_duplicate_lines(
    spark, frame, tmp_path
):
    lines = [("a", 1, "1 2"), ("a", 2, "oops"), ("a", 3, "3 4"), ("a", 4, "3 4")]
    importer = EdgeImporter(spark, str(tmp_path))
    importer.add(frame(lines[2:] * 2, SCHEMAS["edge_lines"]))
    with stopped_at_write(2):
        importer.add(frame(lines[:1], SCHEMAS["edge_lines"]))
    importer.add(frame(lines[:3], SCHEMAS["edge_lines"]))
    assert rows(importer.edges.read()) == [(1, 2), (3, 4), (3, 4)]
    assert rows(importer.quarantine.read()) == [lines[1]]


@pytest.mark.parametrize("replacement", ["7 8\n9 10\n11 12\n", "# 1 2\n3 4\n"])
def test_import_rejects_overwritten_file(spark, tmp_path, capsys, replacement):
    source_file = tmp_path / "a.txt"
    tables_dir = str(tmp_path / "tables")
    source_file.write_text("1 2\n3 4\n")
    assert main(["import", str(source_file), tables_dir]) == 0
    source_file.write_text(replacement)
    assert main(["import", str(source_file), tables_dir]) == 1
    assert "a.txt, line 1" in capsys.readouterr().err
    assert rows(EdgeImporter(spark, tables_dir).edges.read()) == [(1, 2), (3, 4)]


def test_import_rejects_batch_with_conflicting_lines(spark, frame, tmp_path):
    with pytest.raises(ChangedLineError, match="a, line 1"):
        EdgeImporter(spark, str(tmp_path)).add(
            frame([("a", 1, "1 2"), ("a", 1, "2 1")], SCHEMAS["edge_lines"])
        )


def test_check_command_lists_every_rejected_file_and_fails(spark, tmp_path, capsys):
    (tmp_path / "good.txt").write_text("1 2\n")
    assert main(["check", str(tmp_path)]) == 0
    for index in range(25):
        (tmp_path / f"poor{index}.txt").write_text("1\n")
    assert main(["check", str(tmp_path)]) == 1
    assert capsys.readouterr().out.count("/poor") == 25


def test_structure_commands_write_their_results(spark, edge_file, tmp_path):
    failures_path = str(tmp_path / "failures")
    stages_path = str(tmp_path / "stages")
    assert (
        main(["failure-points", edge_file, failures_path])
        == main(["dependency-order", edge_file, stages_path])
        == 0
    )
    assert rows(spark.read.parquet(failures_path).filter("n_cut_off = 2")) == [
        ("edge", 2, 3, 2, 2)
    ]
    assert rows(spark.read.parquet(stages_path)) == [
        (-1, -1, 0),
        (2, 2, 1),
        (3, 3, 2),
        (12, 12, 0),
    ]


def test_compact_export_round_trips_edges(spark, frame, tmp_path, sharded_plans):
    roads = brute_force.make_edge_case_roads()
    export_compact(frame(roads, ROADS_SCHEMA), str(tmp_path))
    old_ids, new_ids = zip(*rows(spark.read.parquet(str(tmp_path / "ids"))))
    assert new_ids == tuple(range(len(old_ids)))
    exported_edges = read_edges(
        spark, str(tmp_path / "lines"), on_malformed="fail"
    ).collect()
    restored_edges = [(old_ids[src], old_ids[dst]) for src, dst in exported_edges]
    assert_same_rows(restored_edges, brute_force.get_edge_pairs(roads))


def test_late_and_duplicate_changes_do_not_overwrite_newer_changes(
    spark, frame, tmp_path
):
    newer_changes = [
        (1, 1, 2, "remove", 4.0, TUESDAY),
        (2, 2, 3, "set", 8.0, TUESDAY),
        (3, 2, 3, "set", 9.0, TUESDAY),
        (4, 3, 4, "SET", 1.0, TUESDAY),
        (5, 3, 4, "set", nan, TUESDAY),
        (6, 3, 4, "remove", None, None),
    ]
    late_changes = [(7, 1, 2, "set", 1.0, MONDAY), (8, 1, 4, "set", 0.0, MONDAY)]
    roads = frame([(1, 2, 1.0), (2, 3, 1.0), (3, 4, 5.0), (3, 4, 2.0)], ROADS_SCHEMA)
    store = EdgeStore(spark, str(tmp_path))
    for batch in (newer_changes * 2, late_changes, newer_changes):
        store.initialise(roads)
        store.merge(frame(batch, SCHEMAS["road_changes"]))
    assert rows(store.edges()) == [(1, 4, 0.0, 8), (2, 3, 9.0, 3), (3, 4, 2.0, None)]
    assert rows(store.quarantine.read().select("change_id")) == [(4,), (5,), (6,)]

    distance_changes = compute_distance_changes(
        roads, frame(newer_changes + late_changes, SCHEMAS["road_changes"]), 1
    )
    assert rows(distance_changes) == [(2, 1.0, inf), (3, 2.0, inf), (4, 4.0, 0.0)]


def test_added_edges_update_the_stored_tree(spark, frame, tmp_path, both_plans):
    initial_edges = [(0, 1), (0, 2), (2, 3), (3, 4), (4, 5), (5, 6), (7, 8)]
    added_edges = [(1, 3), (0, 5), (6, 7), (4, 0), (9, 1), (0, 1)]
    store = TreeStore(spark, str(tmp_path))
    store.initialise(frame(initial_edges, LINKS_SCHEMA), 0)
    update_args = (
        frame(initial_edges + added_edges, LINKS_SCHEMA),
        frame(added_edges, LINKS_SCHEMA),
    )
    assert rows(store.add_edges(*update_args)) == [
        (3, 2, 2, 2, 1),
        (5, 4, 4, 1, 0),
        (6, 5, 5, 2, 5),
        (7, None, None, 3, 6),
        (8, None, None, 4, 7),
    ]
    assert rows(store.add_edges(*update_args)) == []
    assert_same_rows(
        store.tree().collect(),
        brute_force.reference_forest(initial_edges + added_edges, [0]),
    )
