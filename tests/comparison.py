"""Compare DataFrames against expected rows and DuckDB query results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from edgewalk.sources.tables import SCHEMAS


def sort_rows(records):
    """Sort rows that may contain nulls, NaNs and lists."""

    def sort_key(row):
        return [
            (value is None, value != value, value if value == value else 0)
            for value in row
        ]

    return sorted((tuple(row) for row in records), key=sort_key)


def rows(df):
    """Collect a DataFrame as sorted tuples."""
    return sort_rows(df.collect())


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"


def run_sql(sql, data_dir, tables=tuple(SCHEMAS)):
    """Run DuckDB SQL over the ``tables`` in ``data_dir`` and return an Arrow table."""
    with duckdb.connect(config={"memory_limit": "6GB", "temp_directory": ""}) as conn:
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(conn.sql(sql))


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same column names, types and rows."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} {_get_column_types(expected)}"
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` equals the result of ``sql`` over the tables in ``data_dir``."""
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def _get_column_types(table):
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
