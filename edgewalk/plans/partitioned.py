"""Plan execution with a fixed partition count, without changing the caller's session config."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from edgewalk.plans.checkpoints import CountedFrame, materialize
from edgewalk.plans.lookup import LISTED_KEYS

_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Min/max pruning of cached batches works for In predicates, but not for InSet.
    "spark.sql.optimizer.inSetConversionThreshold": str(LISTED_KEYS),
    # These two settings keep generated code identical across steps, so it is compiled only once.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


class FixedPartitions:
    """Checkpoints or caches DataFrames using exactly ``count`` shuffle partitions.

    With adaptive query execution (AQE), checkpoints lose their partitioning metadata, so every
    search step would reshuffle the entire state. Steps are therefore planned in a cloned session
    with AQE disabled, and use explicit broadcast hints and hot key salting instead.
    """

    def __init__(self, spark: SparkSession, count: int):
        self.count = count
        settings = spark._jsparkSession.conf().getAll().toString()
        self._planner = _get_planning_session(spark, settings, count)

    def checkpoint(self, df: DataFrame) -> CountedFrame:
        """Checkpoint and count ``df``, preserving its partitioning."""
        saved_df, row_count = materialize(_rebind_to_session(self._planner, df))
        return CountedFrame(_rebind_to_session(df.sparkSession, saved_df), row_count)

    def persist(self, df: DataFrame) -> DataFrame:
        """Cache ``df``, preserving its partitioning. An application's sessions share one cache."""
        _rebind_to_session(self._planner, df).persist()
        return df


@lru_cache(maxsize=16)
def _get_planning_session(
    spark: SparkSession, _settings: str, partitions: int
) -> SparkSession:
    """Clone ``spark``. Clones are cached per config because each compiles its own code."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in {
        **_SETTINGS,
        "spark.sql.shuffle.partitions": str(partitions),
    }.items():
        session.conf.set(name, value)
    return session


def _rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, df._jdf.logicalPlan()), spark
    )
