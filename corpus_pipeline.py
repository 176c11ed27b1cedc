"""Corpus preprocessing: quality filtering, deduplication, decontamination, redaction, tokenization.

Run with ``spark-submit corpus_pipeline.py TABLES WORK``, where ``TABLES`` is a directory containing
the ``documents``, ``labels`` and ``benchmark`` tables of :mod:`edgewalk.llm.tables`. Each stage's
output is saved under ``WORK``, and rerunning the command resumes after the last completed stage.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns, including
any extra ones. Empty input produces empty output. Stages set the session's maximum Arrow batch
size to ``ARROW_BATCH_BYTES``, which does not affect results.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewalk.llm.decontamination import drop_contaminated
from edgewalk.llm.near_duplicates import drop_near_duplicates
from edgewalk.llm.quality import CLEAN_GRADE
from edgewalk.llm.queries import (
    load_multilingual_codec,
    fit_pii_model,
    fit_quality_model,
)
from edgewalk.llm.rows import checkpoint_as_table
from edgewalk.llm.stages import Stage, run_stages
from edgewalk.llm.tables import read_table
from edgewalk.session import get_session

# By default, a text batch uses tens of megabytes in both the executor and its Python worker.
ARROW_BATCH_BYTES = 2 << 20


def _with_arrow_batch_limit(stage: Stage) -> Stage:
    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_arrow_batch_limit
def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk, toxic, null and empty texts using a classifier trained on the corpus labels."""
    return fit_quality_model(spark, sf_dir).select(docs, CLEAN_GRADE)


@_with_arrow_batch_limit
def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


@_with_arrow_batch_limit
def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the words overlap the benchmark. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@_with_arrow_batch_limit
def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Keeps all rows, even null texts."""
    return (
        fit_pii_model(spark)
        .redact(docs)
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


@_with_arrow_batch_limit
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``(doc_id, token_ids, n_tokens, decodes_back)`` per row; a null text has no tokens."""
    return (
        load_multilingual_codec()
        .round_trip(docs)
        .selectExpr(
            "doc_id",
            "token_ids",
            "BIGINT(size(token_ids)) AS n_tokens",
            "decoded = BINARY(coalesce(text, '')) AS decodes_back",
        )
    )


STAGES = [
    ("quality", select_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact_pii),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet.

    Outputs are stored in the shared checkpoint directory for the lifetime of the application.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _name, stage in STAGES:
        docs = checkpoint_as_table(stage(spark, docs, sf_dir)).df
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's output path and row count."""
    parser = argparse.ArgumentParser(description="Turn a raw corpus into token ids.")
    parser.add_argument("tables", help="the folder of the input tables")
    parser.add_argument(
        "work", help="a folder for the result of each stage, as Parquet"
    )
    args = parser.parse_args(argv)
    for path, stage_df in run_stages(get_session(), STAGES, args.tables, args.work):
        print(f"{path}: {stage_df.count()} rows")


if __name__ == "__main__":
    main()
