"""Test ordinal regression on known parameters and the quality classifier on held-out labels."""

import numpy as np
import pytest

from edgewalk.llm.ordinal import SparseRows, fit_cumulative_link
from edgewalk.llm.quality import (
    CLEAN_GRADE,
    JUNK_GRADE,
    TOXIC_GRADE,
    QualityModel,
    labels_to_grades,
)
from edgewalk.llm.tables import read_table
from tests.conftest import get_dataset_path
from tests.llm.conftest import sort_by_repr

RATINGS_SCHEMA = "doc_id BIGINT, grade INT"
# One sample text per grade. The ad text is synthetic test data.
SAMPLES = {
    1: "BUY!! NOW!! BUY!! NOW!!",
    3: "some words, BUY!! and more words",
    5: "some calm words, and more of them.",
}


@pytest.fixture(scope="module")
def model(docs, frame):
    ratings = [(1, 1), (3, 3), (5, 5), (5, 7), (None, 1), (6, None), (7, 1), (8, 0)]
    return QualityModel.fit(
        docs([*SAMPLES.items(), (5, SAMPLES[5]), (6, "x"), (7, None)], "grade slots"),
        frame(ratings, RATINGS_SCHEMA),
    )


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(20_000, 3))
    weights = [2, -1, 0]
    thresholds = [-1.5, 0, 2]
    ranks = np.searchsorted(
        thresholds, matrix @ weights + rng.logistic(size=len(matrix))
    )
    features = SparseRows(len(matrix), *np.nonzero(matrix), matrix.ravel())
    fitted_params = np.concatenate(
        fit_cumulative_link(features, ranks, 3, penalty=0.01)
    )
    assert fitted_params == pytest.approx(weights + thresholds, abs=0.08)


def mean_holdout_scores_by_grade(spark, data_dir):
    """Train on two thirds of the labels and return the mean holdout scores per grade."""
    corpus = read_table(spark, data_dir, "documents")
    ratings = labels_to_grades(read_table(spark, data_dir, "labels"))
    fitted_model = QualityModel.fit(corpus, ratings.where("doc_id % 3 <> 0"))
    holdout_df = fitted_model.score(
        corpus.join(ratings.where("doc_id % 3 = 0"), "doc_id"), CLEAN_GRADE
    )
    return (
        holdout_df.select("grade", "expected_grade", "kept")
        .toPandas()
        .groupby("grade")
        .mean()
    )


def test_holdout_scores_with_hundreds_of_labels(spark, medium_tables):
    means = mean_holdout_scores_by_grade(spark, medium_tables)
    assert means.expected_grade.is_monotonic_increasing
    assert means.kept[JUNK_GRADE] < 0.1 and means.kept[TOXIC_GRADE] < 0.35
    assert means.kept[CLEAN_GRADE] > 0.97


def test_holdout_scores_with_thousands_of_labels(spark):
    means = mean_holdout_scores_by_grade(spark, get_dataset_path("sf0.1"))
    assert means.expected_grade.to_numpy() == pytest.approx(
        means.index.to_numpy(), abs=0.25
    )
    assert means.kept[JUNK_GRADE] < 0.05 and means.kept[TOXIC_GRADE] < 0.05
    assert means.kept[CLEAN_GRADE] > 0.99


def test_score_and_select_handle_edge_case_rows(docs, model):
    rows = [
        (1, SAMPLES[1]),
        (3, SAMPLES[3]),
        *[(None, SAMPLES[5])] * 2,
        (4, f"{SAMPLES[1]} " * 50_000),
        (6, None),
        (7, " "),
    ]
    corpus = docs(rows, "kept expected_grade")
    scored = model.score(corpus, 4).collect()
    rounded_grades = [
        row.expected_grade and round(row.expected_grade) for row in scored
    ]
    assert rounded_grades == [1, 3, 5, 5, 1, None, None]
    assert [row.kept for row in scored] == [
        False,
        False,
        True,
        True,
        False,
        False,
        False,
    ]
    selected = model.select(corpus, 3).collect()
    assert sort_by_repr(selected) == sort_by_repr(
        (*row, "clash", "clash") for row in rows[1:4]
    )
    assert model.score(docs([]), 4).collect() == []


@pytest.mark.parametrize("ratings, expected", [([], None), ([(1, 1)], 1.0)])
def test_model_with_fewer_than_two_grades_keeps_all_documents(
    docs, frame, ratings, expected
):
    corpus = docs([(1, "a text")])
    fitted_model = QualityModel.fit(corpus, frame(ratings, RATINGS_SCHEMA))
    assert fitted_model.score(corpus, 2).first()[2:] == (expected, 1.0, True)


def test_label_flags_map_to_grades(frame):
    cases = {
        (1, 1): TOXIC_GRADE,
        (0, 1): TOXIC_GRADE,
        (None, 1): TOXIC_GRADE,
        (0, None): JUNK_GRADE,
        (1, 0): CLEAN_GRADE,
        (1, None): None,
        (None, 0): None,
    }
    labels = frame(
        [(1, *flags) for flags in cases], "doc_id INT, quality INT, toxic INT"
    )
    assert [row.grade for row in labels_to_grades(labels).collect()] == list(
        cases.values()
    )
