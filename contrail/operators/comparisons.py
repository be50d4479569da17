"""Delays set against their circumstances: carriers compared fairly, and the pull of each weather measure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.weather import is_delayed
from contrail.operators.common import bounded_broadcast
from contrail.operators.enrich import join_hourly_weather

MEASURES = ("temperature", "wind_speed", "humidity", "precipitation_intensity", "visibility")


def carrier_delays(events: DataFrame, hourly: DataFrame) -> DataFrame:
    """Delayed flights per carrier and direction against the number that their settings let expect.

    A setting is an airport, hour of day and weather condition in one direction. Flights are
    counted per setting and carrier first, so no window ever holds single flights. Each flight
    counts for the carrier that operates it; codeshares are left out.
    """
    own = events.where(F.col("codeshared_flight_iatanumber").isNull())
    setting = ["direction", "airport_code", "hour", "condition"]
    counts = join_hourly_weather(own, hourly).groupBy(
        "airline_iata", "direction", "airport_code", F.hour("scheduled_time").alias("hour"),
        F.coalesce("w_condition", F.lit("unknown")).alias("condition")).agg(
        F.count("*").alias("n"), F.count_if(is_delayed("delay_minutes")).alias("late"))
    alike = Window.partitionBy(*setting)
    expected = F.col("n") * F.sum("late").over(alike) / F.sum("n").over(alike)
    return counts.withColumn("expected", expected).groupBy("airline_iata", "direction").agg(
        F.sum("n").alias("flights"), F.sum("late").alias("delayed"), F.sum("expected").alias("expected_delayed")
    ).withColumn("delay_ratio", F.when(F.col("expected_delayed") > 0, F.col("delayed") / F.col("expected_delayed")))


def _correlation(x: str, y: str, group: Window) -> tuple[Column, Column, Column]:
    """Products of the distances of ``x`` and ``y`` from their means, weighted by ``n``: x with y, x with x, y with y."""
    dx, dy = [F.col(c) - F.sum(F.col("n") * F.col(c)).over(group) / F.sum("n").over(group) for c in (x, y)]
    return F.col("n") * dx * dy, F.col("n") * dx * dx, F.col("n") * dy * dy


def delay_weather_correlation(events: DataFrame, hourly: DataFrame) -> DataFrame:
    """Pearson and rank correlation of delay minutes with each weather measure, per airport and direction.

    Flights without delay minutes were on time. Equal pairs of delay and value are counted
    before anything is ranked. Equal values share the mean of their ranks. A coefficient is
    NULL where all delays or all values are equal.
    """
    counts = events.groupBy(
        "airport_code", "direction", F.to_date("scheduled_time").alias("obs_date"), F.hour("scheduled_time").alias("obs_hour"),
        F.coalesce("delay_minutes", F.lit(0)).cast("double").alias("delay")).agg(F.count("*").alias("n"))
    weather = bounded_broadcast(hourly.select("airport_code", "obs_date", "obs_hour", *[
        F.col(m).cast("double").alias(m) for m in MEASURES]))
    key = ["airport_code", "direction", "measure"]
    cells = counts.join(weather, ["airport_code", "obs_date", "obs_hour"]).unpivot(
        ["airport_code", "direction", "delay", "n"], list(MEASURES), "measure", "value").where(
        F.abs("value") < float("inf")).groupBy(*key, "delay", "value").agg(F.sum("n").alias("n"))

    def mean_rank(column: str) -> Column:
        upto = F.sum("n").over(Window.partitionBy(*key).orderBy(column))
        return upto - (F.sum("n").over(Window.partitionBy(*key, column)) - 1) / 2

    group = Window.partitionBy(*key)
    ranked = cells.withColumns({"delay_rank": mean_rank("delay"), "value_rank": mean_rank("value")})
    parts = dict(zip(("xy", "xx", "yy"), _correlation("delay", "value", group)))
    parts |= dict(zip(("rank_xy", "rank_xx", "rank_yy"), _correlation("delay_rank", "value_rank", group)))
    vary = (F.min("delay") < F.max("delay")) & (F.min("value") < F.max("value"))

    def coefficient(prefix: str) -> Column:
        xy, xx, yy = [F.sum(prefix + part) for part in ("xy", "xx", "yy")]
        return F.when(vary, F.round(xy / F.sqrt(xx) / F.sqrt(yy), 6))

    return ranked.withColumns(parts).groupBy(*key).agg(
        F.sum("n").alias("flights"), coefficient("").alias("correlation"), coefficient("rank_").alias("rank_correlation"))
