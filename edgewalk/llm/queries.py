"""Queries that run each operator over its full input table, given a SparkSession and a folder."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewalk.llm.bpe import BytePairCodec
from edgewalk.llm.decontamination import benchmark_overlap
from edgewalk.llm.html_text import extract_main_text
from edgewalk.llm.licenses import scan_licenses
from edgewalk.llm.near_duplicates import find_near_duplicates
from edgewalk.llm.pii import PiiModel
from edgewalk.llm.pii_candidates import BASE_KINDS
from edgewalk.llm.pii_examples import example_annotations
from edgewalk.llm.pseudo_likelihood import MaskedLanguageModel
from edgewalk.llm.quality import CLEAN_GRADE, QualityModel, labels_to_grades
from edgewalk.llm.secret_scan import BASE_RULES, find_secrets
from edgewalk.llm.tables import read_table
from edgewalk.llm.topk import PivotIndex

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 matches for every 50th embedding, with components quantized to 1/256."""
    quantize_expr = "transform(embedding, x -> IF(abs(x) < DOUBLE('inf'), floor(256 * DOUBLE(x)), NULL))"
    vectors = read_table(spark, folder, "embeddings").withColumn(
        "embedding", F.expr(quantize_expr)
    )
    return PivotIndex(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the credentials in each document."""
    kinds = [rule.kind for rule in BASE_RULES]
    detections = find_secrets(read_table(spark, folder, "documents"))
    base_spans = F.filter("secrets", lambda span: span["kind"].isin(kinds))
    return detections.select(
        "doc_id", *_span_summary(F.col("secrets"), base_spans, kinds)
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's overlap with the benchmark and summarize the matching items."""
    benchmark = read_table(spark, folder, "benchmark")
    report = benchmark_overlap(read_table(spark, folder, "documents"), benchmark)
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(F.col("item_ids")).alias("n_items"),
        _digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document and mark it as ``kept`` if it is at least 50% likely to be clean."""
    scored = fit_quality_model(spark, folder).score(
        read_table(spark, folder, "documents"), CLEAN_GRADE
    )
    return scored.select("doc_id", "expected_grade", "tail_probability", "kept")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """List the licenses detected in each document, either as full text or as a notice."""
    report = scan_licenses(read_table(spark, folder, "documents"))
    return report.withColumns(
        {
            "n_licenses": _count(F.col("licenses")),
            "licenses": F.array_join("licenses", ","),
        }
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.selectExpr("page_id", "url", "text", "BIGINT(length(text)) AS n_chars")


def pii_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the PII in each document."""
    detections = fit_pii_model(spark).find(read_table(spark, folder, "documents"))
    base_spans = F.filter("pii", lambda span: span["base"])
    return detections.select(
        "doc_id", *_span_summary(F.col("pii"), base_spans, BASE_KINDS)
    )


def fluency_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a masked language model trained on the whole corpus."""
    docs = read_table(spark, folder, "documents")
    return MaskedLanguageModel.fit(docs).score(docs)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, and report digests of the token ids and decoded bytes."""
    round_tripped = load_multilingual_codec().round_trip(
        read_table(spark, folder, "documents")
    )
    return round_tripped.select(
        "doc_id",
        _count(F.col("token_ids")).alias("n_tokens"),
        _digest(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def fit_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Fit the quality classifier to the labelled documents of a corpus."""
    ratings = labels_to_grades(read_table(spark, folder, "labels"))
    return QualityModel.fit(read_table(spark, folder, "documents"), ratings)


def fit_pii_model(spark: SparkSession) -> PiiModel:
    """Fit the PII detector to the built-in synthetic examples."""
    return PiiModel.fit(example_annotations(spark))


def load_multilingual_codec(folder: str | None = None) -> BytePairCodec:
    """Load the multilingual vocabulary from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return BytePairCodec.from_file(
        Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def _span_summary(
    spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    def count_spans(kind: str) -> Column:
        return _count(F.filter(base_spans, lambda span: span["kind"] == kind)).alias(
            f"n_{kind}"
        )

    def format_spans(span_array: Column) -> Column:
        return F.transform(
            span_array,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    span_list = F.array_join(format_spans(spans), ",").alias("spans")
    return [
        *map(count_spans, kinds),
        _digest(format_spans(base_spans)).alias("base_sha256"),
        span_list,
    ]


def _count(values: Column) -> Column:
    return F.size(values).cast("bigint")


def _digest(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)
