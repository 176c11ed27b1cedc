"""Incrementally ingest edge-list files into a deduplicated edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from edgewalk.operators.edges import dedupe_edges
from edgewalk.sources.edge_lists import (
    MALFORMED,
    classify_lines,
    extract_raw_lines,
    scan_lines,
)
from edgewalk.sources.stored import StoredTable
from edgewalk.streaming.base import StreamJob


class EdgeImportStream(StreamJob):
    """Counts the input lines per distinct edge, as ``(src, dst, n_lines)``.

    Attributes:
        quarantine: ``(file_name, line_text)`` of the malformed lines.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._edges = StoredTable(
            spark,
            f"{folder}/edges",
            "src BIGINT, dst BIGINT, n_lines BIGINT",
            key=["src", "dst"],
            merge={"n_lines": "sum(n_lines)"},
        )
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", "file_name STRING, line_text STRING"
        )

    def read(self, reader: DataStreamReader, path: str) -> DataFrame:
        return scan_lines(reader, path)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lines = classify_lines(extract_raw_lines(batch))
        self._edges.upsert(dedupe_edges(lines, count_as="n_lines"), batch_id)
        self.quarantine.append(lines.filter(F.col("status") == MALFORMED), batch_id)

    def result(self) -> DataFrame:
        return self._edges.read()
