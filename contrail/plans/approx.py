"""Approximate and skew-exposing statistics over the flight events and raw records.

Percentiles use Spark's streaming quantile summaries (``percentile_approx``) and
distinct counts use HyperLogLog sketches (``hll_sketch_agg``); both merge compact
per-task sketches, so memory per group stays bounded however large a group grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.times import month_text
from contrail.plans.events import load_flight_events
from contrail.sources.tables import read_table

# Rank accuracy of the percentile sketch: relative rank error is 1 / accuracy.
PERCENTILE_ACCURACY = 10_000
# The distinct-count sketch has 2 ** 14 registers: a standard error under 1 %.
DISTINCT_LOG_REGISTERS = 14
# Share of all records from which a flight number counts as heavy.
HEAVY_SHARE = 0.01


def approx_route_delay_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th delay percentiles per route and direction, rank error 1/10,000."""
    events = load_flight_events(spark, base_dir).where(F.col("delay_minutes").isNotNull())
    stats = events.groupBy("origin", "destination", "direction").agg(
        F.count(F.lit(1)).alias("flights"),
        F.percentile_approx("delay_minutes", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias("p"))
    return stats.select("origin", "destination", "direction", "flights",
                        *[F.col("p")[i].cast("int").alias(name)
                          for i, name in enumerate(("p50_delay", "p90_delay", "p99_delay"))])


def approx_distinct_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct flight numbers per airport and month of departure."""
    events = load_flight_events(spark, base_dir).where(
        F.col("airport_code").isNotNull() & F.col("flight_iata").isNotNull() & F.col("departure_date").isNotNull())
    return events.groupBy("airport_code", month_text(F.col("departure_date")).alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("flight_iata", DISTINCT_LOG_REGISTERS)).alias("distinct_flights"))


def approx_heavy_flight_numbers(spark: SparkSession, base_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Flight numbers holding at least ``share`` of all raw records, with their record counts.

    The counts are exact: a grouped count combines map-side, so even a number holding a
    third of all rows costs one partial row per task, and the total comes from a scalar
    subquery rather than a collect. Exact counts trivially meet any error bound.
    """
    raw = read_table(spark, base_dir, "flight_records")
    total = raw.agg(F.count(F.lit(1))).scalar()
    counts = (raw.where(F.col("flight.iataNumber").isNotNull())
              .groupBy(F.col("flight.iataNumber").alias("flight_iatanumber"))
              .agg(F.count(F.lit(1)).alias("est_rows")))
    return counts.where(F.col("est_rows") >= total * share)
