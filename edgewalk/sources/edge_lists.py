"""Edge-list text files: one ``src dst`` or ``src dst [weight [ignored ...]]`` per line.

Blank lines and lines whose first token starts with ``#`` are skipped. Every other line is either
an edge or malformed.
"""

from __future__ import annotations

import reprlib

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from edgewalk.functions import text
from edgewalk.plans.checkpoints import materialize
from edgewalk.plans.numbering import number_rows_by_block
from edgewalk.plans.skew import skew_join

EDGE = "edge"
SKIPPED = "skipped"
MALFORMED = "malformed"
DEFAULT_WEIGHT = 1.0

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"


class MalformedLineError(ValueError):
    """Raised when a strict load encounters a malformed line."""

    def __init__(self, file_name: str, line_no: int, line_text: str):
        super().__init__(
            f"{file_name}, line {line_no}: malformed edge {reprlib.repr(line_text)}"
        )
        self.file_name = file_name
        self.line_no = line_no
        self.line_text = line_text


def get_edge_columns(weighted: bool) -> list[str]:
    """Return the column names of a parsed edge."""
    return ["src", "dst", "weight"] if weighted else ["src", "dst"]


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read a file or folder tree, in batch or as a stream, for :func:`extract_raw_lines`.

    Lines are split on line feeds only; a carriage return is treated as whitespace.
    """
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line_text"),
    )


def extract_raw_lines(scanned_lines: DataFrame, *, numbered: bool = False) -> DataFrame:
    """Return ``(file_name[, line_no], line_text)``, preserving a leading byte-order mark (BOM).

    Spark's reader strips the BOM, so it is inferred from the file size exceeding the total line
    length by three bytes, or two if the trailing line feed is missing. This check does not work
    for compressed files, so their BOM is not restored.
    """
    extra_bytes = F.expr(
        "max(file_size) - sum(octet_length(line_text) + 1) AS uncounted"
    )
    candidate_files = (
        scanned_lines.groupBy("file_name").agg(extra_bytes).filter("uncounted >= 2")
    )
    bom_files = materialize(
        candidate_files.filter(~F.col("file_name").rlike(_COMPRESSED_FILE_PATTERN))
    )

    lines = scanned_lines
    if numbered or bom_files.rows:
        lines = number_rows_by_block(lines, "split", "index", within=["file_name"])
        lines = lines.withColumn("line_no", F.col("index") + 1)
    if bom_files.rows:
        bom = F.when(F.expr("line_no = 1 AND uncounted IS NOT NULL"), _BYTE_ORDER_MARK)
        lines = skew_join(lines, bom_files, ["file_name"], "left")
        lines = lines.withColumn("line_text", F.concat_ws("", bom, "line_text"))
    return lines.select("file_name", *(["line_no"] if numbered else []), "line_text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(file_name, line_no, line_text)``, keeping large files splittable."""
    return extract_raw_lines(scan_lines(spark.read, path), numbered=True)


def classify_lines(
    lines: DataFrame,
    *,
    weighted: bool = False,
    default_weight: float = DEFAULT_WEIGHT,
    negative_ids: bool = True,
) -> DataFrame:
    """Parse ``line_text``, adding ``status`` and, for edges, ``src``, ``dst`` and ``weight``.

    If ``negative_ids`` is false, a line with a negative vertex id is malformed.
    """
    tokens = F.col("_tokens")
    fields = {
        "src": text.to_vertex(F.get(tokens, 0)),
        "dst": text.to_vertex(F.get(tokens, 1)),
    }
    if weighted:
        weight = F.when(F.size(tokens) > 2, text.to_weight(F.get(tokens, 2)))
        fields["weight"] = weight.otherwise(float(default_weight))

    # Single-row generators prevent Catalyst from inlining the regexes into downstream filters.
    tokenized = lines.withColumn(
        "_tokens", F.explode(F.array(text.tokens(F.col("line_text"))))
    )
    edge_struct = F.struct(*[value.alias(name) for name, value in fields.items()])
    parsed = tokenized.select("*", F.inline(F.array(edge_struct)))

    is_edge = F.col("src").isNotNull() & F.col("dst").isNotNull()
    is_edge &= F.col("weight").isNotNull() if weighted else F.size(tokens) == 2
    if not negative_ids:
        is_edge &= F.least("src", "dst") >= 0
    has_content = ~F.get(tokens, 0).startswith(text.COMMENT_PREFIX)
    return parsed.select(
        *lines.columns,
        F.when(is_edge, EDGE)
        .when(has_content, MALFORMED)
        .otherwise(SKIPPED)
        .alias("status"),
        *[F.when(is_edge, F.col(name)).alias(name) for name in fields],
    )


def parse_edges(
    lines: DataFrame,
    *,
    weighted: bool = False,
    default_weight: float = DEFAULT_WEIGHT,
    negative_ids: bool = True,
) -> DataFrame:
    """Parse the ``line_text`` column into edges, dropping blank, comment and malformed lines."""
    classified = classify_lines(
        lines,
        weighted=weighted,
        default_weight=default_weight,
        negative_ids=negative_ids,
    )
    return classified.filter(F.col("status") == EDGE).select(
        *get_edge_columns(weighted)
    )


def read_edges(
    spark: SparkSession,
    path: str,
    *,
    weighted: bool = False,
    default_weight: float = DEFAULT_WEIGHT,
    negative_ids: bool = True,
    on_malformed: str = "drop",
) -> DataFrame:
    """Read edge-list files as ``(src, dst[, weight])``.

    ``on_malformed="fail"`` raises :class:`MalformedLineError` instead of dropping a bad line.
    """
    if on_malformed not in ("drop", "fail"):
        raise ValueError(f"on_malformed must be 'drop' or 'fail', not {on_malformed!r}")

    def get_malformed_lines(lines: DataFrame) -> DataFrame:
        classified = classify_lines(lines, weighted=weighted, negative_ids=negative_ids)
        return classified.filter(F.col("status") == MALFORMED).select(*lines.columns)

    lines = extract_raw_lines(scan_lines(spark.read, path))
    # Line numbers require an extra pass, so compute them only for the error message.
    if on_malformed == "fail" and not get_malformed_lines(lines).isEmpty():
        first_bad_line = (
            get_malformed_lines(read_lines(spark, path))
            .orderBy("file_name", "line_no")
            .first()
        )
        raise MalformedLineError(*first_bad_line)
    return parse_edges(
        lines,
        weighted=weighted,
        default_weight=default_weight,
        negative_ids=negative_ids,
    )


def check_files(lines: DataFrame, *, weighted: bool = False) -> DataFrame:
    """Count each file's lines by status and flag whether a strict load would succeed."""
    status = F.col("status")
    return (
        classify_lines(lines, weighted=weighted)
        .groupBy("file_name")
        .agg(
            F.count_if(status == EDGE).alias("n_edges"),
            F.count_if(status == SKIPPED).alias("n_skipped"),
            F.count_if(status == MALFORMED).alias("n_malformed"),
            F.min(F.when(status == MALFORMED, F.col("line_no"))).alias(
                "first_bad_line"
            ),
        )
        .withColumn("loadable", F.col("n_malformed") == 0)
    )
