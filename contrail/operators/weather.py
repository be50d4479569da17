"""Weather operators: hourly normalization, daily envelopes and the weather/time dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.times import floor_to_hour, normalize_airport, parse_event_time, to_day
from contrail.functions.weather import ADVERSE_CONDITIONS, condition_label, daily_condition, explode_observations

HOURLY_MEASURES = ("temperature", "wind_speed", "humidity", "precipitation_type",
                   "precipitation_intensity", "visibility")

WEATHER_HOURLY_COLUMNS = ("airport_code", "obs_date", "obs_hour", "observed_at") + HOURLY_MEASURES + ("condition",)


def hourly_candidates(observations: DataFrame, measures=HOURLY_MEASURES) -> DataFrame:
    """Observations keyed by normalized airport, date and hour, with the columns that rank them.

    Only the ``measures`` asked for are carried, so a job that needs just the condition
    reads just that column. Rows without a usable airport code are left out; condition
    tags are normalized.
    """
    return observations.select(
        normalize_airport(F.col("airport_code")).alias("airport_code"),
        F.to_date("observed_at").alias("obs_date"),
        F.hour("observed_at").alias("obs_hour"),
        "observed_at", *measures,
        condition_label(F.col("condition")).alias("condition"),
        "ingested_at", "obs_id",
    ).where(F.col("airport_code").isNotNull() & (F.col("airport_code") != ""))


def reduce_hourly(candidates: DataFrame) -> DataFrame:
    """One candidate per airport and hour: the latest observation, then the latest ingested, then the greatest id.

    An associative ``max_by`` aggregation: Spark combines it map-side before the
    shuffle, and re-reducing already reduced rows with new ones gives the same winners
    as reducing everything at once, which is what incremental merges rely on.
    """
    cols = [c for c in candidates.columns if c not in ("airport_code", "obs_date", "obs_hour")]
    best = (candidates.groupBy("airport_code", "obs_date", "obs_hour")
            .agg(F.max_by(F.struct(*cols), F.struct("observed_at", "ingested_at", "obs_id")).alias("w")))
    return best.select("airport_code", "obs_date", "obs_hour", *[F.col(f"w.{c}").alias(c) for c in cols])


def weather_hourly(observations: DataFrame, measures=HOURLY_MEASURES) -> DataFrame:
    """One observation per airport and hour, the grain flights are matched on.

    Copies share an ``obs_id`` and so change nothing; corrections (a later
    ``ingested_at`` for the same time) replace the earlier observation. The winner does
    not depend on ``measures``, which only chooses the columns carried along.
    """
    reduced = reduce_hourly(hourly_candidates(observations, measures))
    return reduced.select(*[c for c in WEATHER_HOURLY_COLUMNS if c in reduced.columns])


def route_from_path(path_col) -> F.Column:
    """The route folder following ``raw/weather/`` in a landed file path, lower-cased."""
    return F.lower(F.regexp_extract(path_col, r"raw/weather/([^/]+)/", 1))


WEATHER_DAILY_COLUMNS = ("route", "date", "avg_precipitation_mm", "avg_sealevel_airpressure", "avg_temperature",
                         "max_temperature", "min_temperature", "avg_wind_speed")


def weather_daily(envelopes: DataFrame, keep=()) -> DataFrame:
    """One standardized row per element of each envelope's ``data`` (a NULL or empty array gives none).

    Measures are renamed, not averaged; NULL and NaN are copied as they are. The envelope
    columns ``keep`` come first.
    """
    rows = envelopes.select(*keep, route_from_path(F.col("file_path")).alias("route"),
                            explode_observations("data").alias("o"))
    return rows.select(
        *keep, "route",
        to_day(F.col("o.date")).alias("date"),
        F.col("o.prcp").alias("avg_precipitation_mm"),
        F.col("o.pres").alias("avg_sealevel_airpressure"),
        F.col("o.tavg").alias("avg_temperature"),
        F.col("o.tmax").alias("max_temperature"),
        F.col("o.tmin").alias("min_temperature"),
        F.col("o.wspd").alias("avg_wind_speed"),
    )


def daily_conditions(envelopes: DataFrame) -> DataFrame:
    """One condition label per route and day.

    Overlapping envelopes are resolved by the latest ``fetched_at``, then the greatest
    ``envelope_id``, then the earliest position in ``data``; a map-side ``max_by``.
    """
    rows = envelopes.select(route_from_path(F.col("file_path")).alias("route"), "fetched_at", "envelope_id",
                            F.posexplode("data").alias("pos", "o"))
    rows = rows.select("route", "fetched_at", "envelope_id", "pos", to_day(F.col("o.date")).alias("date"),
                       F.col("o.prcp").alias("prcp"), F.col("o.wspd").alias("wspd")).where(F.col("date").isNotNull())
    best = rows.groupBy("route", "date").agg(
        F.max_by(F.struct("prcp", "wspd"),
                 F.struct("fetched_at", "envelope_id", (-F.col("pos")).alias("p"))).alias("w"))
    return best.select(
        "route", "date",
        F.col("w.prcp").alias("avg_precipitation_mm"),
        F.col("w.wspd").alias("avg_wind_speed"),
        daily_condition(F.col("w.prcp"), F.col("w.wspd")).alias("condition"),
    )


def weather_dim(observations: DataFrame, adverse=ADVERSE_CONDITIONS) -> DataFrame:
    """Each observed condition label once, flagged adverse or not."""
    labels = (observations.select(condition_label(F.col("condition")).alias("weather_condition"))
              .where(F.col("weather_condition").isNotNull() & (F.col("weather_condition") != ""))
              .distinct())
    return labels.select("weather_condition", F.col("weather_condition").isin(*adverse).alias("is_adverse"))


def hour_grid(span: DataFrame) -> DataFrame:
    """Calendar breakdown of every hour from ``lo`` to ``hi`` (both floored to the hour) of a one-row span."""
    span = span.where(F.col("lo").isNotNull()).select(floor_to_hour("lo").alias("lo"), floor_to_hour("hi").alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    h = F.col("hour_start")
    return grid.select(
        h, F.to_date(h).alias("date"), F.year(h).alias("year"), F.quarter(h).alias("quarter"),
        F.month(h).alias("month"), F.dayofmonth(h).alias("day"), (F.weekday(h) + 1).alias("weekday"),
        F.hour(h).alias("hour"),
    )


def calendar_hours(spark, start: str, end: str) -> DataFrame:
    """Calendar breakdown of every hour between two zoneless times given as text, both ends included."""
    span = spark.range(1).select(F.lit(start).cast("timestamp_ntz").alias("lo"),
                                 F.lit(end).cast("timestamp_ntz").alias("hi"))
    return hour_grid(span)


def time_dim(raw: DataFrame) -> DataFrame:
    """Calendar breakdown of every hour between the earliest and latest scheduled hour of the records.

    The span comes from one global min/max aggregate over both scheduled times (it is
    combined map-side, so each task sends one partial row). Flooring to the hour is
    monotonic, so it is applied to the two extremes only. The hours are generated with
    ``sequence`` from that single row, so no data is collected to the Spark driver.
    """
    dep = parse_event_time(F.col("departure.scheduledTime"))
    arr = parse_event_time(F.col("arrival.scheduledTime"))
    span = raw.agg(F.least(F.min(dep), F.min(arr)).alias("lo"), F.greatest(F.max(dep), F.max(arr)).alias("hi"))
    return hour_grid(span)
