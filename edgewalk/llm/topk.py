"""Exact top-k search by inner product on a pivot-distance index (iDistance; Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to it, and each pivot's vectors are
bucketed by that distance into annuli. The triangle inequality gives an upper bound on the scores in
an annulus. A query probes annuli in descending order of upper bound, in rounds of increasing size,
and stops once the next bound is below its k-th score. This prunes most comparisons for clustered
vectors, but few for vectors distributed uniformly in high dimensions.

Only a bounded sample and one row per annulus are collected to the driver. Vectors and queries are
compared in blocks of bounded size, regardless of how many are duplicates.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from edgewalk.llm.pivots import Annuli, Pivots
from edgewalk.llm.rows import (
    add_columns,
    bounded_sample,
    list_array,
    checkpoint_as_table,
)
from edgewalk.plans.frames import create_empty_df

# Cap on the default pivot count, which is about sqrt(n) / 8 for n vectors.
MAX_DEFAULT_PIVOTS = 1024

_FIRST_ROUND_ANNULI = 4
_ROUND_GROWTH_FACTOR = 8
_QUERIES_PER_MATMUL = 256


class PivotIndex:
    """An index of ``vectors (vec_id, embedding)`` for exact inner product search.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Short vectors are
    zero-padded. Other columns are ignored. The same rules apply to queries.

    Args:
        vectors: the rows to index. The full input is indexed, not just the sample.
        pivots: the maximum number of pivots, fitted by k-means on a sample. The default grows
            with the row count.
        rings: the number of annuli around each pivot.
        sample_rows: the maximum sample size. Affects performance only, not results.
        block_rows: the approximate number of vectors, and of queries, a task compares at once.

    Attributes:
        comparisons: the number of pairs scored by the latest search.
    """

    def __init__(
        self,
        vectors: DataFrame,
        *,
        pivots: int | None = None,
        rings: int = 4,
        sample_rows: int = 16_384,
        block_rows: int = 8192,
    ):
        cleaned = checkpoint_as_table(_clean_vectors(vectors))
        norm = F.sqrt(
            F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        )
        dimensions, max_norm = cleaned.df.agg(
            F.max(F.size("vector")), F.max(norm)
        ).first()
        sampled = bounded_sample(cleaned, "vec_id", sample_rows).toArrow()["vector"]
        matrix = (
            _to_matrix(sampled, dimensions)
            if len(sampled)
            else np.zeros((1, dimensions or 0))
        )
        num_pivots = pivots or min(
            math.isqrt(cleaned.rows) // 8 + 1, MAX_DEFAULT_PIVOTS
        )
        fitted = Pivots.fit(matrix, max_norm or 0.0, num_pivots, rings)

        def compute_keys(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            return fitted.key(_to_matrix(batch, fitted.dimensions))

        keyed = add_columns(
            cleaned.df, "vector", compute_keys, "annulus INT, distance DOUBLE"
        )
        self._rows = checkpoint_as_table(keyed).df
        stats = self._rows.groupBy("annulus").agg(
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            F.count("*").alias("held"),
        )
        stats = stats.toArrow().sort_by("annulus")
        self._annuli = Annuli(
            fitted, *(column.to_numpy() for column in stats.columns[:3])
        )
        self._sizes = stats.select(["annulus", "held"])
        self._block_rows = block_rows
        self.comparisons = 0

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for the top ``k`` matches of each query.

        ``queries`` has the same columns as the indexed rows. Self-matches (same id) are excluded.
        Ties go to the smaller ``vec_id``. Queries with fewer than ``k`` candidates return fewer
        rows, and the result is empty if either side is. If both sides have integer embeddings,
        scores are exact 64-bit integers.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        both_integral = _is_integral(queries, "embedding") and _is_integral(
            self._rows, "vector"
        )
        score_type = "BIGINT" if both_integral else "DOUBLE"
        schema = f"query_id BIGINT, vec_id BIGINT, score {score_type}"
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

        top_k = create_empty_df(queries.sparkSession, f"{schema}, rank INT")
        pending = _clean_vectors(queries).selectExpr(
            "vec_id AS query_id",
            "vector",
            "CAST(array() AS ARRAY<INT>) AS visited",
            f"{score_type}(NULL) AS floor",
        )
        self.comparisons, remaining, num_probes = (
            0,
            len(self._sizes),
            _FIRST_ROUND_ANNULI,
        )
        while remaining > 0:
            select_annuli = partial(_select_next_annuli, self._annuli, num_probes)
            query_state = F.struct("vector", "visited", "floor")
            routed = add_columns(
                pending, query_state, select_annuli, "stops ARRAY<INT>"
            )
            active, num_active = checkpoint_as_table(routed.filter("size(stops) > 0"))
            if not num_active:
                break
            candidates = top_k.drop("rank").union(self._visit(active, k, schema))
            ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
            top_k = checkpoint_as_table(ranked.filter(F.col("rank") <= k)).df
            thresholds = top_k.filter(F.col("rank") == k).selectExpr(
                "query_id", "score AS floor"
            )
            updated = active.selectExpr(
                "query_id", "vector", "concat(visited, stops) AS visited"
            )
            pending = updated.join(thresholds, "query_id", "left")
            remaining = remaining - num_probes
            num_probes = num_probes * _ROUND_GROWTH_FACTOR
        return top_k.select("query_id", "rank", "vec_id", "score")

    def _visit(self, active: DataFrame, k: int, schema: str) -> DataFrame:
        """Score each annulus against its queries, cogrouping vector buckets with query buckets."""
        probes = active.selectExpr(
            "explode(stops) AS annulus", "query_id", "vector", "floor"
        )
        probe_counts = (
            probes.groupBy("annulus").agg(F.count("*").alias("asked")).toArrow()
        )
        workloads = probe_counts.join(self._sizes, "annulus")
        self.comparisons += sum(
            row["asked"] * row["held"] for row in workloads.to_pylist()
        )
        bucket_counts = active.sparkSession.createDataFrame(workloads).selectExpr(
            "annulus",
            f"ceil(held / {self._block_rows}) AS shards",
            f"ceil(asked / {self._block_rows}) AS lanes",
        )

        def to_blocks(
            df: DataFrame, key: str, hash_axis: str, replica_axis: str
        ) -> GroupedData:
            """Hash-partition rows along ``hash_axis`` and replicate them along ``replica_axis``."""
            bucketed = df.join(F.broadcast(bucket_counts), "annulus").selectExpr(
                *df.columns,
                f"pmod(xxhash64({key}), {hash_axis}s) AS {hash_axis}",
                f"explode(sequence(0L, {replica_axis}s - 1)) AS {replica_axis}",
            )
            return bucketed.groupBy("annulus", "shard", "lane")

        grouped = to_blocks(probes, "query_id", "lane", "shard")
        blocks = grouped.cogroup(
            to_blocks(self._rows.drop("distance"), "vec_id", "shard", "lane")
        )
        dimensions = self._annuli.pivots.dimensions
        return blocks.applyInArrow(
            lambda left, right: _scan(left, right, k, dimensions), schema
        )


def _is_integral(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType.elementType, IntegralType)


def _clean_vectors(df: DataFrame) -> DataFrame:
    element_type = "BIGINT" if _is_integral(df, "embedding") else "DOUBLE"
    vector = F.col("embedding").cast(f"ARRAY<{element_type}>").alias("vector")
    df = df.select(F.col("vec_id").cast("bigint"), vector)
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    return (
        df.filter(is_finite)
        .dropna()
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _to_matrix(
    vectors: pa.Array, dimensions: int, dtype: type | None = np.float64
) -> np.ndarray:
    """Zero-pad or truncate lists to ``dimensions`` columns. ``dtype=None`` keeps the input type."""
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros(
        (len(vectors), lengths.max(initial=dimensions)), dtype or values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimensions]


def _select_next_annuli(
    annuli: Annuli, count: int, queries: pa.StructArray
) -> list[pa.Array]:
    """Select each query's top ``count`` unvisited annuli whose upper bound meets its threshold."""
    vectors, visited, thresholds = queries.flatten()
    bounds = annuli.ceilings(_to_matrix(vectors, annuli.pivots.dimensions))
    visited_indices = annuli.numbers.searchsorted(pc.list_flatten(visited).to_numpy())
    bounds[pc.list_parent_indices(visited).to_numpy(), visited_indices] = -np.inf
    mask = (
        _top_k_mask(bounds, count)
        & (bounds > -np.inf)
        & ~_below_threshold_mask(bounds, thresholds)
    )
    return [list_array(annuli.numbers[np.nonzero(mask)[1]], mask.sum(axis=1))]


def _scan(probes: pa.Table, block: pa.Table, k: int, dimensions: int) -> pa.Table:
    """Return each probe's top-k candidates in a block, excluding scores below its ``floor``."""
    block = block.sort_by("vec_id")
    ids = block["vec_id"].to_numpy()
    vectors = _to_matrix(block["vector"], dimensions, None)
    results = [
        pa.table(
            [ids[:0], ids[:0], probes["floor"][:0]], ["query_id", "vec_id", "score"]
        )
    ]
    for batch in probes.to_batches(_QUERIES_PER_MATMUL) if len(ids) else []:
        query_ids = batch["query_id"].to_numpy()
        scores = _inner_products(_to_matrix(batch["vector"], dimensions, None), vectors)
        # Take k + 1 candidates, because one may be a self-match.
        mask = _top_k_mask(scores, k + 1) & ~_below_threshold_mask(
            scores, batch["floor"]
        )
        rows, columns = np.nonzero(mask & (ids != query_ids[:, None]))
        candidates = [query_ids[rows], ids[columns], scores[rows, columns]]
        results.append(pa.table(candidates, schema=results[0].schema))
    return pa.concat_tables(results)


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute inner products in float64 for speed, unless integer precision would be lost."""
    left = queries.astype(np.float64)
    right = vectors.astype(np.float64)
    if np.abs(left).sum(axis=1).max(initial=0) * np.abs(right).max(initial=0) < 2**52:
        return (left @ right.T).astype(np.result_type(queries, vectors), copy=False)
    return queries @ vectors.T


def _top_k_mask(scores: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of the top ``count`` scores per row, breaking ties by lowest column index."""
    kth = max(scores.shape[1] - count, 0)
    cutoff = np.partition(scores, kth, axis=1)[:, [kth]]
    above, tied = scores > cutoff, scores == cutoff
    return above | (
        tied & (tied.cumsum(axis=1) <= count - above.sum(axis=1, keepdims=True))
    )


def _below_threshold_mask(scores: np.ndarray, thresholds: pa.Array) -> np.ndarray:
    """Flag scores below their row's threshold. Null thresholds become NaN and flag nothing."""
    return scores < thresholds.to_numpy(zero_copy_only=False)[:, None]
