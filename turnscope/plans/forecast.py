"""Forecast of difficulty scores from what is known before flights depart."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnscope.config import DEFAULT_CONFIG, ScoringConfig
from turnscope.operators.materialize import materialize
from turnscope.plans.inputs import TARGET, FlightInputs
from turnscope.schemas import DAY, FLIGHT_KEY

#: Days at the end of the table that are forecast.
HORIZON = 30
ALERT_ABOVE = 0.4
#: Inputs of the score that don't depend on actual times, scaled within the day like in the score.
KNOWN_INPUTS = ("load_pct_norm", "transfer_to_checked_ratio_norm", "ground_pressure_pos_norm", "ssr_per_pax_norm")
#: What delays are usual for. Each adds its mean past score.
HABITS = {"at_destination": "scheduled_arrival_station_code", "at_hour": "hour", "of_fleet": "fleet"}
#: A habit with few past flights counts as if it had so many average ones more.
AVERAGE_FLIGHTS = 20


def habit_means(past: DataFrame, by: str, name: str, mean: float) -> DataFrame:
    """Mean past score per value of ``by``, drawn towards the overall mean where there are few flights."""
    drawn = (F.sum(TARGET) + F.lit(AVERAGE_FLIGHTS * mean)) / (F.count(TARGET) + F.lit(AVERAGE_FLIGHTS))
    return past.groupBy(by).agg(drawn.alias(name))


def difficulty_forecast(inputs: FlightInputs, horizon: int = HORIZON, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """True and predicted score of every flight of the last ``horizon`` days, and an alert for high predictions.

    A linear regression is fitted on all earlier flights. Spark solves it from sums that its tasks merge, so the driver sees a matrix of a
    few columns. Actual times of the forecast days reach the true score only. Without earlier flights there is no prediction.
    """
    scored = inputs.scored("base", cfg, keep_inputs=True).withColumns({
        "hour": F.hour("scheduled_departure_datetime_local"), "fleet": F.upper("fleet_type")})
    last = inputs.flights.agg(F.max(DAY)).first()[0]
    rows = materialize(scored.select(
        *FLIGHT_KEY, TARGET, *(F.coalesce(name, F.lit(0.0)).alias(name) for name in KNOWN_INPUTS), *HABITS.values(),
        (F.col(DAY) > F.date_sub(F.lit(last), horizon)).alias("ahead"),
    ))
    past, ahead = rows.where("not ahead"), rows.where("ahead")
    mean = past.agg(F.avg(TARGET)).first()[0]
    if mean is None:
        return with_alert(ahead.withColumn("predicted_score", F.lit(None).cast("double")))
    for name, by in HABITS.items():
        means = materialize(habit_means(past, by, name, mean))
        past, ahead = (part.join(means, by, "left").withColumn(name, F.coalesce(name, F.lit(mean))) for part in (past, ahead))
    features = VectorAssembler(inputCols=[*KNOWN_INPUTS, *HABITS], outputCol="features")
    # The slight penalty gives a solution also where columns are constant or depend on each other.
    model = LinearRegression(labelCol=TARGET, solver="normal", regParam=1e-6, predictionCol="predicted_score").fit(features.transform(past))
    return with_alert(model.transform(features.transform(ahead)))


def with_alert(rows: DataFrame) -> DataFrame:
    return rows.select(*FLIGHT_KEY, TARGET, "predicted_score", (F.col("predicted_score") > ALERT_ABOVE).alias("alert"))
