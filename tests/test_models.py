"""Evaluate the models on held-out data."""

import math
import random
from datetime import datetime, timedelta
from statistics import median

import pytest
from edgewalk.models.topics import predict_topics
from edgewalk.models.trip_cost import fit_trip_costs, predict_trip_costs
from tests import brute_force
from tests.brute_force import LINKS_SCHEMA
from tests.comparison import rows

TRIP_SCHEMA = "distance DOUBLE, started_at TIMESTAMP_NTZ, observed_cost DOUBLE"
TOPIC_SCHEMA = "vertex BIGINT, topic STRING"


def generate_metered_trip(rng):
    """Generate a synthetic trip with weekday peak pricing, noise and occasional meter outliers."""
    distance = rng.uniform(20, 400)
    start = datetime(2025, 3, 3) + timedelta(hours=rng.uniform(0, 336))
    peak_factor = 1.5 if start.weekday() < 5 and 7 <= start.hour < 17 else 1.0
    outlier_factor = 30 if rng.random() < 0.05 else 1
    return (
        distance,
        start,
        2 * distance * peak_factor * outlier_factor * rng.lognormvariate(0, 0.03),
    )


def test_trip_cost_model_is_robust_to_outliers(frame):
    rng = random.Random(5)
    train_trips, test_trips = (
        [generate_metered_trip(rng) for _ in range(count)] for count in (1500, 300)
    )
    train_trips += [
        (10.0, None, cost) for cost in (None, 0.0, -3.0, math.nan, math.inf, 20.0)
    ]
    model = fit_trip_costs(frame(train_trips, TRIP_SCHEMA))
    predictions = predict_trip_costs(model, frame(test_trips, TRIP_SCHEMA)).collect()
    assert (
        median(abs(row.predicted_cost / row.observed_cost - 1) for row in predictions)
        < 0.04
    )
    extreme_predictions = predict_trip_costs(
        model, frame([(0.0, None, None), (1e308, None, None)], TRIP_SCHEMA)
    )
    assert all(
        0 <= row.predicted_cost < math.inf for row in extreme_predictions.collect()
    )


@pytest.mark.parametrize(("label", "expected"), [(None, 7.0), (21.0, 21.0)])
def test_trip_cost_model_handles_zero_or_one_label(frame, label, expected):
    trips = frame([(7.0, datetime(2025, 3, 3), label)], TRIP_SCHEMA)
    predictions = predict_trip_costs(fit_trip_costs(trips), trips)
    assert predictions.first().predicted_cost == pytest.approx(expected)


def test_topics_follow_communities_rather_than_the_hub(frame):
    rng = random.Random(6)
    true_topics = {vertex: "aaabc"[vertex // 60] for vertex in range(300)}
    links = [
        (v, v // 60 * 60 + rng.randrange(60)) for v in true_topics for _ in range(3)
    ]
    links += [(v, rng.randrange(300)) for v in range(0, 300, 2)] + [
        (999, v) for v in true_topics
    ]
    labelled = frame(
        [(v, true_topics[v]) for v in range(0, 300, 6)] + [(1, None)], TOPIC_SCHEMA
    )
    targets = frame([(v,) for v in [*range(1, 300, 3), 5000]], "vertex BIGINT")

    predictions = dict(
        rows(predict_topics(frame(links, LINKS_SCHEMA), labelled, targets))
    )
    rerun_df = predict_topics(
        frame(links[::-1] * 2, LINKS_SCHEMA).repartition(5), labelled, targets
    )
    assert dict(rows(rerun_df)) == predictions
    assert predictions.pop(5000) == "a"
    assert (
        sum(topic == true_topics[vertex] for vertex, topic in predictions.items()) >= 85
    )


def test_topics_without_labels_are_null(frame):
    targets = frame([(1,)], "vertex BIGINT")
    predictions = predict_topics(
        frame([(1, 2)], LINKS_SCHEMA), frame([], TOPIC_SCHEMA), targets
    )
    assert rows(predictions) == [(1, None)]
