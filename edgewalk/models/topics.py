"""Predict vertex topics by label propagation (based on Zhou et al., 2004)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewalk.operators.edges import symmetrize
from edgewalk.plans.adjacency import Adjacency
from edgewalk.plans.checkpoints import CountedFrame, materialize
from edgewalk.plans.frames import union_all
from edgewalk.plans.numbering import number_in_order
from edgewalk.plans.rules import Rule
from edgewalk.plans.skew import skew_join

# Scores are fixed-point integers with this scale, so their sums do not depend on row order.
_SCORE_SCALE = 1 << 30
# One of this many label folds is held out to select which iterations' scores to use.
_VALIDATION_FOLDS = 5
# Maximum number of topics whose scores are packed into one row during propagation.
TOPICS_PER_ROW = 8

_HOLDOUT_PREDICATE = f"pmod(xxhash64(vertex), {_VALIDATION_FOLDS}) = 0"


def predict_topics(
    edges: DataFrame, labelled: DataFrame, targets: DataFrame, steps: int = 4
) -> DataFrame:
    """Return ``(vertex, predicted_topic)`` for ``targets``, learning from ``(vertex, topic)`` rows.

    Each labelled vertex propagates a score for its topic over ``steps`` undirected hops. Edges are
    normalized by the degrees of their endpoints, so hubs do not dominate communities. Each vertex
    is assigned the topic for which it has the largest share of the total score. Unreached vertices
    fall back to the most frequent topic, and the prediction is null only if there are no labels.

    Early iterations reproduce label noise, while late ones oversmooth across communities. The
    number of early iterations to skip is tuned on a holdout set of 20% of the labels.
    """
    labels = materialize(
        labelled.select(F.col("vertex").cast("bigint"), "topic").dropna()
    )
    counts = materialize(labels.df.groupBy("topic").count())
    most_frequent = counts.df.orderBy(F.desc("count"), "topic").first()
    fallback = F.lit(most_frequent.topic if most_frequent else None).cast("string")
    topics = materialize(number_in_order(counts.df.select("topic"), "topic", "number"))
    labels = materialize(skew_join(labels, topics, ["topic"]).drop("topic")).df

    layout = _ScoreLayout(min(max(topics.rows, 1), TOPICS_PER_ROW))
    holdout = labels.filter(_HOLDOUT_PREDICATE).select("vertex")
    history = _propagate_scores(
        edges, labels, holdout.union(targets.select("vertex")), layout, steps
    )
    totals = history.groupBy("wave", "lane").agg(
        *(F.sum(col).alias(col) for col in layout.slots)
    )
    totals = materialize(layout.per_topic(totals)).df
    scores = materialize(history.filter("wanted")).df

    def get_scores(vertices: DataFrame) -> DataFrame:
        return layout.per_topic(scores.join(vertices, "vertex", "left_semi"))

    def explode_cutoffs(df: DataFrame) -> DataFrame:
        # Keep at least two iterations to cover both odd and even hop counts.
        cutoffs = (
            f"explode(sequence(0, least(wave, {max(steps - 1, 0)}))) AS first_wave"
        )
        return df.filter("NOT set_aside").selectExpr("*", cutoffs)

    holdout_preds = _select_top_topics(
        explode_cutoffs(get_scores(holdout)), explode_cutoffs(totals), ["first_wave"]
    )
    correct = holdout_preds.join(labels, ["vertex", "number"])
    cutoff = (
        correct.groupBy("first_wave")
        .count()
        .orderBy(F.desc("count"), "first_wave")
        .first()
    )

    is_used = F.col("wave") >= (cutoff.first_wave if cutoff else 0)
    best = materialize(
        _select_top_topics(get_scores(targets).filter(is_used), totals.filter(is_used))
    )
    predicted = targets.select("vertex").join(
        skew_join(best, topics, ["number"]), "vertex", "left"
    )
    return predicted.select(
        "vertex", F.coalesce("topic", fallback).alias("predicted_topic")
    )


class _ScoreLayout:
    """Wide-format score layout: each row holds one group (``lane``) of ``width`` topics.

    Each topic has one column for holdout labels and one for training labels. A score is null if no
    such label has reached the vertex.
    """

    def __init__(self, width: int):
        self._width = width
        slot_keys = product(("true", "false"), range(width))
        self.slots = {f"score_{index}": key for index, key in enumerate(slot_keys)}

    def own_scores(self, labels: DataFrame) -> DataFrame:
        """Convert each ``(vertex, number)`` label to its initial score row."""
        scores = (
            f"IF(({_HOLDOUT_PREDICATE}) = {is_holdout} AND number % {self._width} = {slot},"
            f" {_SCORE_SCALE}L, NULL) AS {col}"
            for col, (is_holdout, slot) in self.slots.items()
        )
        return labels.selectExpr("vertex", f"number DIV {self._width} AS lane", *scores)

    def per_topic(self, df: DataFrame) -> DataFrame:
        """Unpivot the score columns into ``(set_aside, number, score)`` rows, dropping nulls."""
        stack_args = ", ".join(
            f"{is_holdout}, lane * {self._width} + {slot}, {col}"
            for col, (is_holdout, slot) in self.slots.items()
        )
        stack_expr = (
            f"stack({len(self.slots)}, {stack_args}) AS (set_aside, number, score)"
        )
        return (
            df.selectExpr("*", stack_expr)
            .drop("lane", *self.slots)
            .filter("score IS NOT NULL")
        )


def _propagate_scores(
    edges: DataFrame,
    labels: DataFrame,
    targets: DataFrame,
    layout: _ScoreLayout,
    steps: int,
) -> DataFrame:
    """Return scores per ``vertex`` and iteration (``wave``), flagging ``targets`` as ``wanted``.

    In the final iteration, non-target scores are needed only for the totals, so they are
    pre-aggregated under a null vertex before the shuffle.
    """
    pairs = materialize(symmetrize(edges.select("src", "dst")).filter("src <> dst"))
    vertices = pairs.df.selectExpr("src AS vertex", "false AS wanted")
    vertices = vertices.union(targets.selectExpr("bigint(vertex)", "true")).groupBy(
        "vertex"
    )
    degree = F.expr("count_if(NOT wanted) AS degree")
    vertices = materialize(vertices.agg(degree, F.max("wanted").alias("wanted")))
    rule = Rule(
        {col: f"bigint({col} * share)" for col in layout.slots}
        | {"degree": "dst_degree", "wanted": "dst_wanted"},
        merge={col: f"sum({col})" for col in layout.slots}
        | {"degree": "max(degree)", "wanted": "max(wanted)"},
    )
    state = materialize(
        skew_join(layout.own_scores(labels), vertices, ["vertex"], "left")
    )
    history = [state.df]
    enriched_edges = skew_join(
        pairs, vertices.renamed("dst", "dst_degree", "dst_wanted"), ["dst"]
    )
    with Adjacency(enriched_edges) as graph:
        # Each task aggregates one row of scores per edge.
        graph.make_room(CountedFrame(state.df, graph.size))
        for step in range(1, steps + 1):
            msgs = graph.expand(state).selectExpr(
                "*", "1 / (sqrt(degree) * sqrt(dst_degree)) share"
            )
            if step == steps:
                msgs = msgs.withColumn("dst", F.expr("IF(dst_wanted, dst, NULL)"))
            state = graph.checkpoint(
                rule.best(rule.offers(msgs, ["lane"]), ["lane", "vertex"])
            )
            history.append(state.df)
    return union_all(df.withColumn("wave", F.lit(i)) for i, df in enumerate(history))


def _select_top_topics(
    scores: DataFrame, totals: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each vertex's top topic ``number``, ranking by score divided by the topic total."""
    scores = scores.groupBy(*by, "number", "vertex").agg(F.sum("score").alias("score"))
    totals = totals.groupBy(*by, "number").agg(
        F.expr("sum(CAST(score AS DECIMAL(28))) AS total")
    )
    return (
        skew_join(scores, totals, [*by, "number"])
        .groupBy(*by, "vertex")
        .agg(F.expr("min((-score / double(total) AS lag, number)).number AS number"))
    )
