"""Detect credentials in text using only built-in Spark functions.

A trigram index selects the candidate documents for each rule, and the rule's regex runs only on
those candidates. Rules with no required trigrams fall back to a full scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewalk.llm.rows import (
    join_on_row_key,
    row_key,
    checkpoint_as_table,
    unique_column_name,
)
from edgewalk.llm.trigrams import can_match_empty, look_up, trigram_index, trigram_query
from edgewalk.plans.lookup import sparse_join


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports the leftmost non-overlapping matches of ``pattern``.

    The pattern must have the same semantics in Java and Python. A match is discarded, without
    retrying, if its capture ``group`` has fewer than ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def __post_init__(self):
        if can_match_empty(self.pattern):
            raise ValueError(f"the pattern of {self.kind} can match the empty string")


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Credentials identifiable by their published format.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/-]{24,}=*"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]+@"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)``, to ``docs (doc_id, text)``.

    Each span covers a full match, as zero-based, end-exclusive code point offsets. Spans are sorted
    by start, then by rule order. Spans from different rules may overlap. Texts are scanned in full,
    and null or empty texts have no spans. Every row is returned with the spans of its own text,
    even if its id is null or duplicated. An existing ``secrets`` column is replaced.

    ``index`` is an optional persisted :func:`~edgewalk.llm.trigrams.trigram_index` of ``docs``.
    """
    if not rules:
        raise ValueError("at least one rule is needed")
    queries = {}
    indexed_spans = []
    full_scan_spans = []
    for order, rule in enumerate(rules):
        spans = F.when(
            F.col("text").rlike(rule.pattern),
            _find_match_spans(F.col("text"), rule, order),
        )
        if query := trigram_query(rule.pattern):
            queries[f"rule{order}"] = query
            indexed_spans.append(F.when(F.col(f"rule{order}"), spans))
        else:
            full_scan_spans.append(spans)

    # Run full scans before the join, so the text column is shuffled only if the caller selects it.
    full_scan_cols = {unique_column_name(): spans for spans in full_scan_spans}
    df = docs.withColumns(full_scan_cols)
    span_cols = list(full_scan_cols)
    if queries:
        candidates = look_up(trigram_index(docs) if index is None else index, queries)
        span_cols.append(unique_column_name())
        df = join_on_row_key(
            df,
            _verify_candidates(docs, candidates, indexed_spans).toDF(
                "row", span_cols[-1]
            ),
            "left",
        )

    def to_output_span(span: Column) -> Column:
        return F.struct(*(span[name].alias(name) for name in ("kind", "start", "end")))

    secrets = F.transform(F.sort_array(_concat_arrays(span_cols)), to_output_span)
    return df.withColumn("secrets", secrets).drop(*span_cols)


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, spans: list[Column]
) -> DataFrame:
    """Return ``(row, spans)`` for the candidates that match at least one rule."""
    texts = docs.select(F.xxhash64("doc_id").alias("doc_key"), "doc_id", "text")
    matches = sparse_join(texts, candidates, ["doc_key"]).select(
        row_key(), _concat_arrays(spans)
    )
    return (
        checkpoint_as_table(matches.toDF("row", "spans"))
        .df.filter("size(spans) > 0")
        .distinct()
    )


def _concat_arrays(arrays: Sequence[Column | str]) -> Column:
    return F.flatten(F.array_compact(F.array(*arrays)))


def _find_match_spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Compute a rule's match spans from the cumulative lengths of matches and their gaps."""
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.transform(F.split(text, rule.pattern), _length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, 0), _length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, rule.group), _length).alias(
            "captured"
        ),
    )

    def build_span(match: Column, end: Column) -> Column:
        start = (end - match["size"]).alias("start")
        kind = F.lit(rule.kind).alias("kind")
        span = F.struct(start, F.lit(order).alias("order"), end.alias("end"), kind)
        return F.when(match["captured"] >= rule.min_length, span)

    def lengths_to_spans(lengths: Column) -> Column:
        ends = _prefix_sums(
            F.transform(lengths, lambda match: match["gap"] + match["size"])
        )
        return F.array_compact(F.zip_with(lengths, ends, build_span))

    return _evaluate_once(matches, lengths_to_spans)


def _length(text: Column) -> Column:
    return F.length(text)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by stride doubling, since appending one sum at a time is quadratic."""

    def add_stride(sums: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")), values, add_stride
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    return F.transform(F.array(value), func)[0]
