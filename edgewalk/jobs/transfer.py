"""Import and export edges between edge-list text files and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgewalk.operators.edges import compact_ids, dedupe_edges, join_endpoint_labels
from edgewalk.plans.checkpoints import CountedFrame, ScratchTable, materialize
from edgewalk.plans.lookup import matching_rows
from edgewalk.plans.skew import can_broadcast
from edgewalk.sources.edge_lists import EDGE, MALFORMED, SKIPPED, classify_lines
from edgewalk.sources.stored import StoredTable
from edgewalk.sources.tables import SCHEMAS

_LINE_KEYS = ["file_name", "line_no"]


class ChangedLineError(ValueError):
    """Raised when an import finds conflicting text for the same file name and line number."""

    def __init__(self, file_name: str, line_no: int):
        super().__init__(
            f"{file_name}, line {line_no}: the text has changed; rename the new file"
        )
        self.file_name, self.line_no = file_name, line_no


class EdgeImporter:
    """Idempotent importer that loads text lines into an edge table.

    A ledger stores the hash of every imported line, keyed by file name and line number, so lines
    can arrive out of order, in overlapping batches or more than once.

    Attributes:
        edges: ``(src, dst[, weight])``, one row per edge line.
        quarantine: ``(file_name, line_no, line_text)``, one row per malformed line.
    """

    def __init__(self, spark: SparkSession, folder: str, *, weighted: bool = False):
        self._weighted = weighted
        edge_schema = "src BIGINT, dst BIGINT" + (", weight DOUBLE" if weighted else "")
        self.edges = StoredTable(spark, f"{folder}/edges", edge_schema)
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", SCHEMAS["edge_lines"]
        )
        self._ledger = StoredTable(
            spark,
            f"{folder}/ledger",
            "file_name STRING, line_no BIGINT, text_hash BIGINT",
            _LINE_KEYS,
        )

    def add(self, lines: DataFrame) -> DataFrame:
        """Import the ``(file_name, line_no, line_text)`` rows that are not yet in the ledger.

        Returns the status and parsed values of all input lines except blanks and comments. If a
        line's text has changed, raises :class:`ChangedLineError` without storing anything.
        """
        status = F.col("status")
        classified_lines = classify_lines(lines, weighted=self._weighted).withColumns(
            {
                "text_hash": F.xxhash64("line_text"),
                "line_text": F.when(status == MALFORMED, F.col("line_text")),
            }
        )
        batch_df = materialize(classified_lines).df
        new_lines = self._unrecorded(batch_df)
        if new_lines.rows:
            # Commit the ledger last. Until then, a retry overwrites this entire version.
            version = self._ledger.next_version()
            self.edges.append(new_lines.df.filter(status == EDGE), version)
            self.quarantine.append(new_lines.df.filter(status == MALFORMED), version)
            self._ledger.append(new_lines.df, version)
        return batch_df.filter(status != SKIPPED).drop("line_text", "text_hash")

    def _unrecorded(self, batch_df: DataFrame) -> CountedFrame:
        """Return the deduplicated lines missing from the ledger; raise on conflicting text."""
        lines = batch_df.withColumn("recorded", F.lit(False))
        if self._ledger.exists():
            file_names = materialize(batch_df.select("file_name").distinct())
            recorded_lines = matching_rows(self._ledger.read_unmerged(), file_names)
            recorded_lines = recorded_lines.withColumn("recorded", F.lit(True))
            lines = lines.unionByName(recorded_lines, allowMissingColumns=True)
        line_window = Window.partitionBy(*_LINE_KEYS).orderBy(F.desc("recorded"))
        with_prev_hash = lines.withColumn(
            "other_hash", F.lag("text_hash").over(line_window)
        )
        new_or_changed = with_prev_hash.filter(
            "NOT recorded AND other_hash IS DISTINCT FROM text_hash"
        )
        new_lines, (row_count, conflict_count) = ScratchTable().write(
            new_or_changed, "true", "other_hash IS NOT NULL"
        )
        if conflict_count:
            first_conflict = (
                new_lines.filter("other_hash IS NOT NULL").orderBy(*_LINE_KEYS).first()
            )
            raise ChangedLineError(first_conflict.file_name, first_conflict.line_no)
        return CountedFrame(new_lines, row_count)


def export_compact(edges: DataFrame, folder: str) -> DataFrame:
    """Renumber the vertices from 0 and write the distinct edges as edge-list text.

    Writes the text to ``folder/lines`` and the ``(vertex, new_id)`` mapping to ``folder/ids``.
    Returns ``(src, dst, new_src, new_dst, line_text)``.
    """
    distinct_edges = materialize(dedupe_edges(edges.select("src", "dst")))
    id_mapping = materialize(compact_ids(distinct_edges.df))
    id_mapping.df.write.parquet(f"{folder}/ids")
    mapped_edges = join_endpoint_labels(distinct_edges, id_mapping, "new_id")
    if not can_broadcast(id_mapping):
        # Materialize so the shuffle joins run once for both the text files and the returned rows.
        mapped_edges = materialize(mapped_edges).df
    renumbered_edges = mapped_edges.selectExpr(
        "src",
        "dst",
        "src_new_id AS new_src",
        "dst_new_id AS new_dst",
        "concat_ws(' ', src_new_id, dst_new_id) AS line_text",
    )
    renumbered_edges.select("line_text").write.text(f"{folder}/lines")
    return renumbered_edges
