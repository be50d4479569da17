"""Attach weather to flight events and derive the delay features.

Both weather tables are unique per join key (one row per airport-hour, one per
route-day), so the left joins never change the number of flight rows. The hourly
sides are small next to the flights and are broadcast after a size check. Beyond it the
join is shuffled on airport, date and hour, which spreads a busy airport over many keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.times import floor_to_hour, hour_bucket
from contrail.functions.weather import ADVERSE_CONDITIONS, DELAYED_MINUTES, delay_category, is_delayed, is_weather_delay
from contrail.operators.common import join_lookup
from contrail.operators.flights import flight_events

ENRICHED_COLUMNS = ("direction", "flight_iata", "airport_code", "origin", "destination", "scheduled_time",
                    "delay_minutes", "timestamp_hour", "weather_condition", "is_weather_delay", "delay_category")


def join_hourly_weather(events: DataFrame, hourly: DataFrame) -> DataFrame:
    """Left-join each event to the weather of its airport at the date and hour of its scheduled time."""
    w = hourly.select(F.col("airport_code").alias("w_airport"), "obs_date", "obs_hour",
                      F.col("condition").alias("w_condition"))
    ev = events.withColumns({"_d": F.to_date("scheduled_time"), "_h": F.hour("scheduled_time")})
    airport = F.when(F.col("_d").isNotNull(), F.col("airport_code"))
    joined = join_lookup(ev, w, airport, "w_airport", F.col("_d") == F.col("obs_date"), F.col("_h") == F.col("obs_hour"),
                         spread=("flight_iata", "airport_code"))
    return joined.drop("_d", "_h", "w_airport", "obs_date", "obs_hour")


def enriched_fact(events: DataFrame, hourly: DataFrame, threshold: int = DELAYED_MINUTES,
                  adverse=ADVERSE_CONDITIONS) -> DataFrame:
    """Every flight event with its hour's weather condition and delay features, same row count."""
    joined = join_hourly_weather(events, hourly)
    condition = F.coalesce(F.col("w_condition"), F.lit("unknown"))
    return joined.select(
        "direction", "flight_iata", "airport_code", "origin", "destination", "scheduled_time", "delay_minutes",
        hour_bucket(F.col("scheduled_time")).alias("timestamp_hour"),
        condition.alias("weather_condition"),
        is_weather_delay(F.col("delay_minutes"), condition, threshold, adverse).alias("is_weather_delay"),
        delay_category(F.col("delay_minutes")).alias("delay_category"),
    )


def join_daily_weather(departures: DataFrame, daily: DataFrame) -> DataFrame:
    """Each departure with its route's daily weather on the departure day; no match is ``unknown``."""
    d = daily.select(F.col("route").alias("d_route"), F.col("date").alias("d_date"),
                     "avg_precipitation_mm", "avg_wind_speed", F.col("condition").alias("d_condition"))
    route = F.concat_ws("-", F.col("origin"), F.col("destination"))
    key = F.when(F.col("origin").isNotNull() & F.col("destination").isNotNull(), route)
    joined = join_lookup(departures, d, key, "d_route", F.col("departure_date") == F.col("d_date"),
                         spread=("flight_iata", "departure_date"))
    return joined.select(
        "flight_iata", "origin", "destination", "departure_date", "delay_minutes",
        "avg_precipitation_mm", "avg_wind_speed",
        F.coalesce(F.col("d_condition"), F.lit("unknown")).alias("condition"),
    )


def weather_coverage_gaps(events: DataFrame, hourly: DataFrame) -> DataFrame:
    """Airport-hours with scheduled flight events but no normalized weather row.

    Events are counted per airport-hour first (combined map-side), so the anti-join
    works on one row per airport-hour rather than one per flight.
    """
    per_hour = (events.where(F.col("airport_code").isNotNull() & F.col("scheduled_time").isNotNull())
                .groupBy("airport_code", F.to_date("scheduled_time").alias("date"),
                         F.hour("scheduled_time").alias("hour"))
                .agg(F.count(F.lit(1)).alias("events")))
    w = hourly.select(F.col("airport_code"), F.col("obs_date").alias("date"), F.col("obs_hour").alias("hour"))
    return per_hour.join(w, ["airport_code", "date", "hour"], "left_anti")


# Fewest delayed departures in an adverse-weather airport-hour that raise an alert.
MIN_DELAYED = 3
ALERT_COLUMNS = ("airport_code", "hour_start", "weather_condition", "delayed_departures")


def delayed_departures(records: DataFrame, threshold: int = DELAYED_MINUTES) -> DataFrame:
    """``airport_code`` and ``hour_start`` of every delayed departure among the events of ``records`` (repeats included)."""
    deps = flight_events(records).where((F.col("direction") == "departure") & is_delayed("delay_minutes", threshold)
                                        & F.col("airport_code").isNotNull() & F.col("scheduled_time").isNotNull())
    return deps.select("airport_code", floor_to_hour(F.col("scheduled_time")).alias("hour_start"))


def delayed_counts(records: DataFrame, threshold: int = DELAYED_MINUTES) -> DataFrame:
    """Delayed departures per airport and scheduled hour among the events of ``records`` (repeats counted)."""
    return delayed_departures(records, threshold).groupBy("airport_code", "hour_start").agg(
        F.count(F.lit(1)).alias("delayed"))


def compute_alerts(counts: DataFrame, hourly: DataFrame, minimum: int = MIN_DELAYED,
                   adverse=ADVERSE_CONDITIONS) -> DataFrame:
    """Airport-hours with adverse weather and at least ``minimum`` delayed departures."""
    totals = counts.groupBy("airport_code", "hour_start").agg(F.sum("delayed").alias("delayed_departures"))
    w = hourly.where(F.col("condition").isin(*adverse)).select(
        F.col("airport_code").alias("w_airport"), "obs_date", "obs_hour", F.col("condition").alias("weather_condition"))
    cond = ((totals["airport_code"] == w["w_airport"]) & (F.to_date(totals["hour_start"]) == w["obs_date"])
            & (F.hour(totals["hour_start"]) == w["obs_hour"]))
    joined = totals.where(F.col("delayed_departures") >= minimum).join(w, cond, "inner")
    return joined.select(*ALERT_COLUMNS)
