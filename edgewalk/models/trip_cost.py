"""Predict trip cost from the shortest-path ``distance`` and the ``started_at`` time.

Cost is modelled as a power of the distance times an hour-of-day factor, with separate factors for
weekends. The model is fitted as a linear regression in log space.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewalk.functions.weights import is_finite_cost
from edgewalk.plans.checkpoints import materialize

TIME_SLOTS = 48
# Each refit downweights rows whose absolute log residual in the previous fit exceeds this.
HUBER_LIMIT = 0.1
FIT_ITERATIONS = 3
RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class TripCostModel:
    """Models log(cost / (1 + distance)) as linear in log(1 + distance) plus a time slot term."""

    intercept: float
    slope: float
    slot_terms: tuple[float, ...]

    def log_rate(self) -> Column:
        """Return the predicted log cost per unit distance. A null start time adds no slot term."""
        slot_term = F.coalesce(
            F.get(F.lit(list(self.slot_terms)), _time_slot()), F.lit(0.0)
        )
        return self.intercept + self.slope * F.log1p("distance") + slot_term

    def cost(self) -> Column:
        """Return the predicted cost, which is finite and non-negative."""
        return F.least(
            F.exp(self.log_rate() + F.log1p("distance")), F.lit(sys.float_info.max)
        )


def fit_trip_costs(trips: DataFrame) -> TripCostModel | None:
    """Fit a model on trips with a finite, positive ``observed_cost``; return None if none qualify.

    Each iteration solves the normal equations in one pass over the data. Reweighting between
    iterations makes the fit robust to outliers from faulty meter readings.
    """
    labelled = trips.filter(
        is_finite_cost("observed_cost") & (F.col("observed_cost") > 0)
    )
    label = (F.log("observed_cost") - F.log1p("distance")).alias("label")
    training = materialize(labelled.select("distance", "started_at", label))
    if not training.rows:
        return None

    slots = F.sequence(F.lit(0), F.lit(TIME_SLOTS - 1))
    one_hot = F.transform(
        slots, lambda slot: slot.eqNullSafe(F.col("slot")).cast("double")
    )
    features = array_to_vector(F.concat(F.array(F.log1p("distance")), one_hot))
    features_df = training.df.withColumn("slot", _time_slot()).withColumn(
        "features", features
    )
    regression = LinearRegression(
        solver="normal", regParam=RIDGE_PENALTY, weightCol="trust"
    )

    weight = F.lit(1.0)
    for _ in range(FIT_ITERATIONS):
        fitted = regression.fit(features_df.withColumn("trust", weight))
        slope, *slot_terms = fitted.coefficients.toArray().tolist()
        model = TripCostModel(fitted.intercept, slope, tuple(slot_terms))
        abs_residual = F.abs(F.col("label") - model.log_rate())
        weight = HUBER_LIMIT / F.greatest(abs_residual, F.lit(HUBER_LIMIT))
    return model


def predict_trip_costs(model: TripCostModel | None, trips: DataFrame) -> DataFrame:
    """Add ``predicted_cost``, falling back to ``distance`` if ``model`` is None."""
    return trips.withColumn(
        "predicted_cost", model.cost() if model else F.col("distance")
    )


def _time_slot() -> Column:
    """Return the hourly slot index: 0 to 23 on weekdays and 24 to 47 on weekends."""
    return F.hour("started_at") + F.when(F.weekday("started_at") >= 5, 24).otherwise(0)
