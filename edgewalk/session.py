"""A Spark session tuned for graph searches. The operators also work with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark delete an iteration's checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A search builds hundreds of small plans, so cache their generated code and skip capturing
    # the Python call site of every expression.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resource settings come from ``spark-submit``."""
    options = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("edgewalk").config(map=options).getOrCreate()
