"""Delay-likelihood model: probability that a departure leaves 15 minutes late or more.

Features are only what is known before departure: the airports, the carrier, the
hour, weekday and month of the scheduled time and the weather at that airport-hour.
Training and scoring are Spark ML jobs (indexing, one-hot encoding, logistic
regression), so both scale with the cluster; nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.weather import DELAYED_MINUTES
from contrail.operators import enrich
from contrail.plans.conformance import conformed_events
from contrail.plans.enrichment import load_weather_hourly
from contrail.sources.tables import read_table

CATEGORICAL = ("airport_code", "destination", "airline_iata", "weather_condition")
CALENDAR = ("hour", "weekday", "month")


def departure_features(events: DataFrame, hourly: DataFrame, threshold: int = DELAYED_MINUTES) -> DataFrame:
    """Departures with their label and the allowed features (weather at the scheduled hour)."""
    deps = events.where(F.col("direction") == "departure")
    joined = enrich.join_hourly_weather(deps, hourly)
    t = F.col("scheduled_time")
    return joined.select(
        "flight_iata", "airport_code", "destination", "airline_iata", "departure_date", "scheduled_time",
        F.coalesce(F.col("w_condition"), F.lit("unknown")).alias("weather_condition"),
        F.coalesce(F.hour(t), F.lit(-1)).cast("string").alias("hour"),
        F.coalesce(F.weekday(t), F.lit(-1)).cast("string").alias("weekday"),
        F.coalesce(F.month(t), F.lit(-1)).cast("string").alias("month"),
        F.coalesce(F.col("delay_minutes") >= threshold, F.lit(False)).cast("double").alias("label"),
    )


def is_test_event(flight_iata) -> F.Column:
    """Held-out events: flight numbers ending in 0 or 5."""
    return F.coalesce(F.col(flight_iata).rlike("[05]$"), F.lit(False))


def delay_pipeline() -> Pipeline:
    """Index and one-hot encode the categorical features, then fit a regularized logistic regression."""
    cols = list(CATEGORICAL + CALENDAR)
    indexer = StringIndexer(inputCols=cols, outputCols=[f"{c}_ix" for c in cols], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cols], outputCols=[f"{c}_oh" for c in cols],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in cols], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def train_and_score(features: DataFrame) -> DataFrame:
    """Fit on the training events and score the held-out ones with a delay probability.

    The scores are checkpointed to the shared folder: the result no longer depends on
    the fitted pipeline's plan, and re-reading it never refits or rescores.
    """
    test = is_test_event("flight_iata")
    model = delay_pipeline().fit(features.where(~test))
    scored = model.transform(features.where(test)).select(
        "flight_iata", "airport_code", "departure_date", "scheduled_time",
        vector_to_array("probability")[1].alias("delay_probability"))
    return scored.checkpoint(eager=True)


def delay_likelihood_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay probability for every held-out departure of the de-duplicated flight-event table."""
    events = conformed_events(read_table(spark, base_dir, "flight_records"), read_table(spark, base_dir, "request_log"))
    features = departure_features(events, load_weather_hourly(spark, base_dir, ())).checkpoint(eager=True)
    return train_and_score(features)
