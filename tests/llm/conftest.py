"""Small corpora for testing the training-data operators."""

import random

import pyarrow.parquet as pq
import pytest

DOCS_SCHEMA = "doc_id BIGINT, text STRING"


def generate_text(num_words, seed):
    """Generate text from random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(num_words))


def sort_by_repr(rows):
    """Sort rows that may contain nulls."""
    return sorted(map(tuple, rows), key=repr)


@pytest.fixture(scope="session")
def docs(frame):
    """Return a factory for ``(doc_id, text)`` DataFrames, with extra columns to test name collisions."""

    def create_docs(rows, extra_columns=""):
        extra_exprs = [f"'clash' AS `{name}`" for name in extra_columns.split()]
        return frame(list(rows), DOCS_SCHEMA).selectExpr("*", *extra_exprs)

    return create_docs


@pytest.fixture(scope="session")
def shared_rows(medium_tables):
    """Return a function that reads selected columns of a shared table as tuples."""

    def read_rows(table_name, *columns):
        table = pq.read_table(
            f"{medium_tables}/{table_name}.parquet", columns=list(columns)
        )
        return list(zip(*table.to_pydict().values()))

    return read_rows
