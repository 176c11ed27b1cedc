"""A quality classifier trained on graded ratings by ordinal regression on hashed text features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewalk.llm.ordinal import SparseRows, fit_cumulative_link, sigmoid
from edgewalk.llm.quality_features import (
    NUM_FEATURES,
    WORD_HASH_BUCKETS,
    extract_text_features,
)
from edgewalk.llm.rows import (
    add_columns,
    bounded_sample,
    list_array,
    checkpoint_as_table,
    unique_column_name,
)

# Grades assigned by `labels_to_grades`. A middle grade requires a score between two thresholds, so
# toxic is the lowest grade: additional insults can then never push a text out of it.
TOXIC_GRADE, JUNK_GRADE, CLEAN_GRADE = range(3)

# In order: the fraction of a word's occurrences a grade must explain for the word to indicate it,
# the prior log-odds of being an indicator, and the posterior below which a word gets zero weight.
_MARKED_SHARE = 0.9
_PRIOR_LOG_ODDS = -6
_LEAST_RELEVANCE = 0.01
_PENALTIES = (0.1, 0.02, 0.004)
_VALIDATION_FOLDS = 4


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and one threshold between each adjacent pair of the sorted ``grades``."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, ratings: DataFrame, *, max_rows: int = 6000
    ) -> QualityModel:
        """Train on ``docs (doc_id, text)`` and their integer ``ratings (doc_id, grade)``.

        Training uses at most ``max_rows`` rated documents, sampled by hash. Executors extract
        features from the full texts, and only the features are collected to the driver. The L2
        penalty is tuned on a validation split of a quarter of the sample.

        Ratings with nulls or no matching document are ignored, as are texts without tokens. Rows
        are deduplicated by id, keeping the minimum grade and minimum text. With fewer than two
        distinct grades there is nothing to classify, and the model keeps every text with tokens.
        """
        features, labels = _sample_training_data(docs, ratings, max_rows)
        grades, ranks = np.unique(labels, return_inverse=True)
        if len(grades) < 2:
            return cls(grades, np.zeros(NUM_FEATURES), np.zeros(0))
        return cls(grades, *_fit(features, ranks, _choose_penalty(features, ranks)))

    def score(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Add or replace the ``expected_grade``, ``tail_probability`` and ``kept`` columns.

        The tail probability is ``P(grade >= min_grade)``, with ``min_grade`` capped at the highest
        grade seen in training. A row is kept if this is at least ``min_probability``. Scores depend
        only on a row's full text, so duplicates score the same and empty input gives empty output.
        Texts that are null or have no tokens get a null expected grade and a tail probability of 0.
        """
        scored = self._with_predictions(
            docs, min_grade, "expected_grade", "tail_probability"
        )
        return scored.withColumn("kept", F.col("tail_probability") >= min_probability)

    def select(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Return the rows that :meth:`score` marks as ``kept``, with their columns unchanged."""
        grade_col = unique_column_name()
        tail_col = unique_column_name()
        scored = self._with_predictions(docs, min_grade, grade_col, tail_col)
        return scored.filter(F.col(tail_col) >= min_probability).drop(
            grade_col, tail_col
        )

    def predict(self, texts: pa.Array, min_grade: int) -> list[pa.Array]:
        """Return the expected grades and tail probabilities of a batch of texts."""
        features = extract_text_features(texts)
        is_empty = np.bincount(features.rows, minlength=len(texts)) == 0
        tail_probs = sigmoid(
            features.times(self.weights)[:, None] - np.r_[-np.inf, self.thresholds]
        )
        expected = (tail_probs * np.diff(self.grades, prepend=0)).sum(axis=1)
        tail = tail_probs[
            :, min(self.grades.searchsorted(min_grade), len(self.thresholds))
        ]
        return [
            pa.array(expected, mask=is_empty | (len(self.grades) == 0)),
            pa.array(tail * ~is_empty),
        ]

    def _with_predictions(
        self, docs: DataFrame, min_grade: int, grade_col: str, tail_col: str
    ) -> DataFrame:
        model_bc = docs.sparkSession.sparkContext.broadcast(self)

        def predict(texts: pa.Array) -> list[pa.Array]:
            return model_bc.value.predict(texts, min_grade)

        return add_columns(
            docs, "text", predict, f"{grade_col} DOUBLE, {tail_col} DOUBLE"
        )


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Convert ``labels (doc_id, quality, toxic)`` to grades: 0 toxic, 1 non-toxic junk, 2 clean.

    Toxic takes precedence over junk, and either grade applies even if the other flag is null.
    Otherwise, a null flag gives a null grade.
    """
    grade = (
        F.when(F.expr("toxic = 1"), TOXIC_GRADE)
        .when(F.expr("quality = 0"), JUNK_GRADE)
        .when(F.expr("toxic = 0 AND quality = 1"), CLEAN_GRADE)
    )
    return labels.select("doc_id", grade.alias("grade"))


def _sample_training_data(
    docs: DataFrame, ratings: DataFrame, max_rows: int
) -> tuple[SparseRows, np.ndarray]:
    rated = ratings.groupBy("doc_id").agg(F.min("grade").alias("grade")).dropna()
    rated = checkpoint_as_table(
        rated.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_ratings = F.broadcast(bounded_sample(rated, "doc_id", max_rows))
    sample = docs.select("doc_id", "text").join(sampled_ratings, "doc_id")
    sample = sample.groupBy("doc_id", "grade").agg(F.min("text").alias("text"))
    encoded = add_columns(
        sample, "text", _feature_lists, "slots ARRAY<INT>, values ARRAY<FLOAT>"
    )
    table = encoded.filter("size(slots) > 0").drop("text").toArrow().sort_by("doc_id")

    rows = pc.list_parent_indices(table["slots"]).to_numpy()
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("slots", "values")
    )
    return SparseRows(len(table), rows, columns, values), table["grade"].to_numpy()


def _feature_lists(texts: pa.Array) -> list[pa.Array]:
    features = extract_text_features(texts)
    lengths = np.bincount(features.rows, minlength=features.count)
    return [list_array(features.columns, lengths), list_array(features.values, lengths)]


def _fit(
    features: SparseRows, ranks: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit on features scaled by relevance, so less relevant words are regularized more strongly."""
    weights = _feature_relevance(features, ranks)
    active = np.flatnonzero(weights)
    coefs, thresholds = fit_cumulative_link(
        features.scaled(weights), ranks, len(active), penalty
    )
    weights[active] *= coefs
    return weights, thresholds


def _choose_penalty(features: SparseRows, ranks: np.ndarray) -> float:
    """Return the penalty with the lowest validation error, preferring the strongest on ties."""
    is_holdout = np.arange(len(ranks)) % _VALIDATION_FOLDS == 0
    is_holdout[np.unique(ranks, return_index=True)[1]] = False
    if not is_holdout.any():
        return _PENALTIES[-1]
    training = features.subset(~is_holdout)
    validation = features.subset(is_holdout)

    def compute_validation_error(penalty: float) -> int:
        weights, thresholds = _fit(training, ranks[~is_holdout], penalty)
        return np.abs(
            thresholds.searchsorted(validation.times(weights)) - ranks[is_holdout]
        ).sum()

    return min(_PENALTIES, key=compute_validation_error)


def _feature_relevance(features: SparseRows, ranks: np.ndarray) -> np.ndarray:
    """Return the probability that each word indicates some grade, and 1 for non-word features.

    Without this, the model would overfit to the many words that occur in only a few rated texts
    instead of learning the few informative ones.
    """
    counts = np.bincount(features.columns, minlength=NUM_FEATURES)
    evidence = -np.inf
    for rank in range(ranks.max() + 1):
        in_grade = (ranks == rank)[features.rows]
        grade_counts = np.bincount(features.columns[in_grade], minlength=NUM_FEATURES)
        # Likelihood ratios of an occurrence outside and inside the grade, if the word indicates it.
        out_ratio = 1 - _MARKED_SHARE
        in_ratio = out_ratio + _MARKED_SHARE / in_grade.mean()
        evidence = np.maximum(
            evidence,
            grade_counts * np.log(in_ratio)
            + (counts - grade_counts) * np.log(out_ratio),
        )
    relevance = sigmoid(evidence + _PRIOR_LOG_ODDS)
    relevance[relevance < _LEAST_RELEVANCE] = 0
    relevance[WORD_HASH_BUCKETS:] = 1
    return relevance
