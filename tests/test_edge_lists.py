"""Test parsing of edge-list text and source arguments. The malformed lines are synthetic."""

import math
from codecs import BOM_UTF8
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from edgewalk.sources.arguments import (
    InvalidSourceError,
    parse_source,
    parse_sources,
    to_sources_df,
    parse_sources_column,
)
from edgewalk.sources.edge_lists import (
    MalformedLineError,
    check_files,
    classify_lines,
    parse_edges,
    read_edges,
    read_lines,
)
from edgewalk.sources.replay import write_text_files
from edgewalk.sources.tables import SCHEMAS
from tests.comparison import assert_same_rows, rows

SKIPPED = ("skipped", None, None, None)
MALFORMED = ("malformed", None, None, None)


def edge(src, dst, weight=1.0):
    return ("edge", src, dst, weight)


# Each case is (line text, expected unweighted result, expected weighted result).
LINE_CASES = [
    ("1 2", edge(1, 2), edge(1, 2)),
    (" \t1\v\f2 \r", edge(1, 2), edge(1, 2)),
    ("+7 -0012", edge(7, -12), edge(7, -12)),
    (f"{'0' * 5000}3 4", edge(3, 4), edge(3, 4)),
    (f"{2**63 - 1} {-(2**63)}", edge(2**63 - 1, -(2**63)), edge(2**63 - 1, -(2**63))),
    ("", SKIPPED, SKIPPED),
    (" \r", SKIPPED, SKIPPED),
    ("  #1 2", SKIPPED, SKIPPED),
    ("1 2 2.5", MALFORMED, edge(1, 2, 2.5)),
    ("1 2 -1E+2 toll # x", MALFORMED, edge(1, 2, -100.0)),
    ("1 2 .5", MALFORMED, edge(1, 2, 0.5)),
    ("1 2 5.", MALFORMED, edge(1, 2, 5.0)),
    ("1 2 -nAn", MALFORMED, edge(1, 2, math.nan)),
    ("1 2 +INF", MALFORMED, edge(1, 2, math.inf)),
    ("1 2 -infinity", MALFORMED, edge(1, 2, -math.inf)),
    ("1 2 1e999", MALFORMED, edge(1, 2, math.inf)),
] + [
    (text, MALFORMED, MALFORMED)
    for text in (
        "7",
        "a 2",
        "1,2",
        "1.0 2",
        "1 2e1",
        f"{2**63} 1",
        "1 2 # note",
        "1 2 3d",
        "1 2 0x1p3",
        "1 2 1_0",
        "1\N{NO-BREAK SPACE}2",
        "\N{BYTE ORDER MARK}1 2",
        "1 2\N{LINE SEPARATOR}",
        "1 2\x00",
        "1 \N{FULLWIDTH DIGIT TWO}",
        f"1 2 {'9' * 20000}x",
    )
]

ARGUMENT_CASES = {
    "21": [21],
    " +3,\t0012 ,3,-4": [3, 12, 3, -4],
    f"{'0' * 5000}5,0": [5, 0],
    "": None,
    "3,,4": None,
    "12,": None,
    "1.5": None,
    "3 4": None,
    "1_0": None,
    f"5,{2**63}": None,
    "\N{FULLWIDTH DIGIT ONE}": None,
}


@pytest.mark.parametrize("weighted", [False, True])
def test_classify_lines(frame, weighted):
    lines = frame(
        enumerate(case[0] for case in LINE_CASES), "line_no BIGINT, line_text STRING"
    )
    classified = classify_lines(lines, weighted=weighted).drop("line_text")
    expected = [
        (n, *(case[2] if weighted else case[1][:3]))
        for n, case in enumerate(LINE_CASES)
    ]
    assert_same_rows(classified.collect(), expected)


ids = st.integers(-(2**63), 2**63 - 1)


@settings(max_examples=10, deadline=None, database=None)
@given(
    edges=st.lists(st.tuples(ids, ids, st.floats())),
    gap=st.text(" \t\v\f\r", min_size=1),
)
def test_edges_round_trip_through_text(frame, edges, gap):
    lines = frame(
        [(gap.join(map(repr, row)) + gap,) for row in edges], "line_text STRING"
    )
    assert_same_rows(parse_edges(lines, weighted=True).collect(), edges)


def test_read_edges_handles_mixed_line_endings(spark, tmp_path):
    path = tmp_path / "edges.txt"
    path.write_bytes(b"1 2\r\n2\r3 4\n5 6")
    assert rows(read_edges(spark, str(path))) == [(1, 2), (5, 6)]
    weighted_df = read_edges(
        spark, str(path), weighted=True, default_weight=7, on_malformed="fail"
    )
    assert rows(weighted_df) == [(1, 2, 7.0), (2, 3, 4.0), (5, 6, 7.0)]


def test_strict_read_reports_file_and_line_number(spark, tmp_path):
    (tmp_path / "good.txt").write_text("# only a comment\n")
    (tmp_path / "poor.txt").write_text("1 2\n\n3 x\n4\n")
    with pytest.raises(MalformedLineError, match=r"poor\.txt, line 3: .*3 x"):
        read_edges(spark, str(tmp_path), on_malformed="fail")
    report = rows(check_files(read_lines(spark, str(tmp_path))))
    assert [row[1:] for row in report] == [(0, 1, 0, None, True), (1, 1, 2, 3, False)]


@pytest.mark.parametrize("ending", [b"", b"\n", b"\r\n"])
def test_byte_order_mark_makes_first_line_malformed(spark, tmp_path, ending):
    (tmp_path / "marked.txt").write_bytes(BOM_UTF8 + b"1 2\n3 4" + ending)
    (tmp_path / "plain.txt").write_bytes(b"5 6\n# \xff\xfe is no UTF-8" + ending)
    with pytest.raises(MalformedLineError, match=r"marked\.txt, line 1"):
        read_edges(spark, str(tmp_path), on_malformed="fail")
    assert rows(read_edges(spark, str(tmp_path))) == [(3, 4), (5, 6)]
    report = rows(check_files(read_lines(spark, str(tmp_path))))
    assert [row[1:] for row in report] == [(1, 0, 1, 1, False), (1, 1, 0, None, True)]


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    for file_name, line_count in (("long", 700), ("short", 3)):
        (tmp_path / file_name).write_text(
            "".join(f"{n}\n" for n in range(1, line_count + 1))
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        lines = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(lines) == 703
    assert all(line.line_no == int(line.line_text) for line in lines)


def test_restored_text_files_match_source_table(spark, frame, tmp_path):
    archived_lines = [
        ("_a b", 2, "3 4\r"),
        ("_a b", 1, "\N{BYTE ORDER MARK}1 2"),
        ("../c", 1, "5 6"),
    ]
    lines = frame(archived_lines, SCHEMAS["edge_lines"]).coalesce(1)
    write_text_files(lines, str(tmp_path / "out"))
    assert sorted(map(Path.read_bytes, tmp_path.glob("out/*/part-*"))) == [
        b"5 6\n",
        BOM_UTF8 + b"1 2\n3 4\r\n",
    ]
    assert rows(read_edges(spark, str(tmp_path / "out"))) == [(3, 4), (5, 6)]


@pytest.mark.parametrize("argument", ARGUMENT_CASES, ids=lambda text: repr(text[-20:]))
def test_parse_sources(argument):
    if ARGUMENT_CASES[argument] is None:
        with pytest.raises(InvalidSourceError):
            parse_sources(argument)
    else:
        assert parse_sources(argument) == ARGUMENT_CASES[argument]


def test_parse_sources_column_matches_scalar_parser(frame):
    arguments_df = frame([(text,) for text in ARGUMENT_CASES], "text STRING")
    parsed = arguments_df.select("text", parse_sources_column(F.col("text"))).collect()
    assert {
        text: None if None in sources else sources for text, sources in parsed
    } == ARGUMENT_CASES


def test_source_helpers_reject_extra_ids_and_non_integer_types(spark):
    with pytest.raises(InvalidSourceError):
        parse_source("1,2")
    with pytest.raises(TypeError):
        to_sources_df(spark, "12")
    with pytest.raises(TypeError):
        to_sources_df(spark, [1.5])
