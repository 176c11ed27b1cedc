"""Inject write failures to simulate a job crash."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from edgewalk.sources.stored import StoredTable


@contextmanager
def stopped_at_write(number):
    """Raise in place of write ``number`` (1-based, across all stored tables) and assert the block fails."""
    original_write = StoredTable._write
    call_counter = count(1)

    def write_or_fail(*args):
        if next(call_counter) == number:
            raise InterruptedError("stopped by the test")
        original_write(*args)

    expected_errors = (InterruptedError, StreamingQueryException)
    with patch.object(StoredTable, "_write", write_or_fail):
        with pytest.raises(expected_errors, match="stopped by the test"):
            yield
