"""Licence detection by matching digests of canonicalized text.

Following the SPDX matching guidelines, matching ignores case, whitespace, punctuation, list
numbers, copyright lines and equivalent spellings. Everything else must match exactly, so
"not licensed under the MIT License" is not detected as an MIT notice.

A catalogue has one ``(license, digests)`` row per known text variant, holding either a single
digest of the whole text or the digests of its paragraphs in order.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewalk.llm.license_texts import LONG_TEXT_DIGESTS, known_texts
from edgewalk.llm.rows import row_key, checkpoint_as_table
from edgewalk.plans.checkpoints import CountedFrame
from edgewalk.plans.skew import skew_join

# Maps spelling variants that are equivalent in licence text to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "whilst": "while",
}

_COMMENT_PREFIX = r"[ \t#/*;!<>%-]*+"
_COPYRIGHT_LINE = (
    r"(?:copyright[ \t]*+(?:\(c\)|©|[0-9]{4}|[\[<{])|©|\(c\)[ \t]*+[0-9]{4}).*"
)
_LIST_NUMBER = r"(?:[0-9]{1,2}[.)]|\(?[0-9a-z]\))[ \t]"
_IGNORED_TEXT_PATTERN = rf"\n{_COMMENT_PREFIX}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})"
_NOT_ALPHANUMERIC = r"[^a-z0-9\n\p{L}\p{N}]+"


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return ``(doc_id, digest, whole_text_license, licenses)`` per row of ``docs (doc_id, text)``.

    ``digest`` is the SHA-256 of the entire canonical text, and ``whole_text_license`` the least
    licence in the ``catalogue`` with that digest, if any. The sorted ``licenses`` also has those
    whose wording is a run of entire paragraphs or lines, as at the top of a source file.

    Texts of any length are read whole. Null and empty ones have the digest of the empty string and
    match nothing. Each row is judged by its own text, also if its id is null or repeated. Other
    columns are ignored, and no rows give no rows.
    """
    if catalogue is None:
        catalogue = license_catalogue(docs.sparkSession)
    known_digests = catalogue.dropna().selectExpr(
        "license",
        "xxhash64(digests) AS wording",
        "size(digests) AS parts",
        "posexplode(digests) AS (part, digest)",
    )
    known_digests = checkpoint_as_table(known_digests)

    # Short hashes are fixed-width, so they can be broadcast to filter lines before any shuffle.
    short_hash = F.xxhash64("digest").alias("short")
    known_hashes = known_digests.df.select(
        short_hash, F.lit(True).alias("listed")
    ).distinct()
    segments = skew_join(
        _hash_text_segments(docs).select("*", short_hash),
        known_hashes,
        ["short"],
        "left",
    )
    segments, segment_count = checkpoint_as_table(
        segments.filter("place = 0 OR listed").drop("short")
    )

    matches = skew_join(
        CountedFrame(segments.filter("listed"), segment_count),
        known_digests,
        ["digest"],
    )
    match_groups = matches.groupBy(
        "row", "license", "wording", "parts", F.expr("place - part AS start")
    )
    full_matches = match_groups.agg(F.count_distinct("part").alias("found")).filter(
        "found = parts"
    )
    row_licenses = full_matches.groupBy("row").agg(
        F.expr("min(license) FILTER (WHERE start = 0) AS whole_text_license"),
        F.sort_array(F.collect_set("license")).alias("licenses"),
    )
    report = skew_join(
        CountedFrame(segments.filter("place = 0"), segment_count),
        row_licenses,
        ["row"],
        "left",
    )
    return report.selectExpr(
        "doc_id",
        "digest",
        "whole_text_license",
        "coalesce(licenses, array()) AS licenses",
    )


def license_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue. Union it with a custom catalogue to detect more licences."""
    licenses, texts = zip(*known_texts())
    texts_df = spark.createDataFrame(pa.table({"license": licenses, "text": texts}))
    digest_rows = [
        {"license": name, "digests": [digest]}
        for name, digest in LONG_TEXT_DIGESTS.items()
    ]
    return build_catalogue(texts_df).union(
        spark.createDataFrame(pa.Table.from_pylist(digest_rows))
    )


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Build a catalogue from text files named after their licences, as published by SPDX."""
    files = spark.read.text(path, wholetext=True)
    name = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return build_catalogue(
        files.select(name.alias("license"), F.col("value").alias("text"))
    )


def build_catalogue(texts: DataFrame) -> DataFrame:
    """Build a catalogue from ``(license, text)`` rows, skipping any with empty canonical text."""
    paragraphs = F.transform(
        F.split(_canonicalize_lines("text"), "\n\n+"), _remove_line_breaks
    )
    paragraphs_df = texts.select(
        "license", F.array_remove(paragraphs, "").alias("parts")
    )
    segmentations = F.array_distinct(
        F.array("parts", F.array(F.array_join("parts", "")))
    )
    variants = paragraphs_df.filter("size(parts) > 0").withColumn(
        "parts", F.explode(segmentations)
    )
    return variants.select("license", F.transform("parts", _digest).alias("digests"))


def _hash_text_segments(docs: DataFrame) -> DataFrame:
    """Hash each whole text (``place`` 0), followed by its paragraphs and then its lines."""
    canonical_docs = docs.select(
        "doc_id", row_key().alias("row"), _canonicalize_lines("text").alias("lines")
    )
    paragraphs = F.when(F.col("lines").contains("\n\n"), F.split("lines", "\n\n+"))
    segments = F.concat(
        F.array("lines"), paragraphs.otherwise(F.array()), F.split("lines", "\n")
    )
    segments_df = canonical_docs.select(
        "doc_id", "row", F.posexplode(segments).alias("place", "unit")
    )
    return segments_df.withColumn(
        "digest", _digest(_remove_line_breaks(F.col("unit")))
    ).drop("unit")


def _canonicalize_lines(text_col: str) -> Column:
    """Canonicalize text to lowercase letters and digits, with a newline before each line."""
    lines = F.regexp_replace(
        F.lower(F.concat_ws("\n", F.lit(""), text_col)), _IGNORED_TEXT_PATTERN, "\n"
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        lines = F.replace(lines, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(F.replace(lines, F.lit(" ")), _NOT_ALPHANUMERIC, "")


def _remove_line_breaks(lines: Column) -> Column:
    return F.replace(lines, F.lit("\n"))


def _digest(wording: Column) -> Column:
    return F.sha2(wording, 256)
