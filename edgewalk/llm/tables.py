"""Schemas and a reader for the corpus Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``input_dir/name.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")
