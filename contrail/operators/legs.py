"""Operated flights put together from both boards, and the connections between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.times import hour_number
from contrail.functions.weather import is_adverse
from contrail.operators.enrich import join_hourly_weather

LEG_KEY = ("operating_flight", "origin", "destination", "departure_date")
# Minutes that a change of planes takes, and the longest wait that still counts as a connection.
CHANGE_MINUTES = 45
LONGEST_WAIT = 240


def flight_legs(events: DataFrame) -> DataFrame:
    """One row per operated flight and day, from the events of both boards and all its codeshares.

    ``events`` hold each flight number once per direction, day and airport. The times of an
    end come from one event: the operator's own, else that of the first flight number.
    """
    legs = events.withColumn("operating_flight", F.coalesce("codeshared_flight_iatanumber", "flight_iata"))
    order = F.struct(F.col("codeshared_flight_iatanumber").isNotNull(), F.col("flight_iata").isNull(), "flight_iata")

    def end(direction: str):
        return F.min_by(F.struct("scheduled_time", "actual_time", "delay_minutes"),
                        F.when(F.col("direction") == direction, order)).alias(direction)

    marketed = F.when(F.col("flight_iata") != F.col("operating_flight"), F.col("flight_iata"))
    both = legs.dropna(subset=list(LEG_KEY)).groupBy(*LEG_KEY).agg(
        F.count_distinct(marketed).alias("marketing_flights"), end("departure"), end("arrival"))
    boards = (F.when(F.col("arrival").isNull(), "departure").when(F.col("departure").isNull(), "arrival")
              .otherwise("both"))
    return both.select(*LEG_KEY, boards.alias("boards"), "marketing_flights", *[
        F.col(f"{side}.{field}").alias(name) for side in ("departure", "arrival") for field, name in (
            ("scheduled_time", f"scheduled_{side}"), ("actual_time", f"actual_{side}"),
            ("delay_minutes", f"{side}_delay"))])


def missed_connections(legs: DataFrame, hourly: DataFrame, change: int = CHANGE_MINUTES,
                       longest: int = LONGEST_WAIT) -> DataFrame:
    """Connections per origin, hub and destination, and how many of them delays made impossible.

    Flights meet by hub and hour of departure, so a busy hub is spread over its hours and
    only flights of the right few hours are compared.
    """
    after = lambda time, minutes: F.col(time) + F.make_dt_interval(mins=F.lit(minutes))
    inbound = legs.dropna(subset=["scheduled_arrival", "actual_arrival"]).select(
        F.col("operating_flight").alias("flight_iata"), "origin", F.col("destination").alias("airport_code"),
        F.col("scheduled_arrival").alias("scheduled_time"), "actual_arrival")
    inbound = join_hourly_weather(inbound, hourly).select(
        "origin", F.col("airport_code").alias("hub"), after("actual_arrival", change).alias("ready"),
        is_adverse("w_condition").alias("adverse"), after("scheduled_time", change).alias("earliest"),
        after("scheduled_time", longest).alias("latest"))
    inbound = inbound.withColumn("hour", F.explode(F.sequence(hour_number("earliest"), hour_number("latest"))))
    outbound = legs.dropna(subset=["scheduled_departure", "actual_departure"]).select(
        F.col("origin").alias("hub"), "destination", "scheduled_departure", "actual_departure",
        hour_number("scheduled_departure").alias("hour"))
    pairs = inbound.join(outbound, ["hub", "hour"]).where(
        F.col("scheduled_departure").between(F.col("earliest"), F.col("latest")) & (F.col("destination") != F.col("origin")))
    missed = F.col("actual_departure") < F.col("ready")
    return pairs.groupBy("origin", "hub", "destination").agg(
        F.count("*").alias("connections"), F.count_if(missed).alias("missed"),
        F.count_if(missed & F.col("adverse")).alias("missed_in_weather")).withColumn(
        "pct_missed", F.col("missed") * 100.0 / F.col("connections"))
