"""Jobs over the unified flight-event fact: the fact itself and the reports read from it.

Each job takes the Spark session and the folder holding the landed tables, and
returns a lazy DataFrame; nothing is collected. The ``*_SQL`` constants are
reference statements of the same results for DuckDB, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import flights, reports, routes
from contrail.plans.sql_fragments import FLIGHT_EVENTS_SQL, with_events
from contrail.sources.tables import read_table


def load_flight_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unified flight-event fact of the raw records in ``base_dir``."""
    return flights.flight_events(read_table(spark, base_dir, "flight_records"))


def flight_events_unified(spark: SparkSession, base_dir: str) -> DataFrame:
    """One flat event row per active departure or landed arrival record."""
    return load_flight_events(spark, base_dir)


FLIGHT_EVENTS_UNIFIED_SQL = FLIGHT_EVENTS_SQL


def route_flight_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events whose own origin and destination form a listed route."""
    events = load_flight_events(spark, base_dir)
    listed = read_table(spark, base_dir, "routes")
    return routes.filter_routes(events, listed).select(
        "direction", "flight_iata", "origin", "destination", "scheduled_time", "delay_minutes")


ROUTE_FLIGHT_EVENTS_SQL = with_events("""
SELECT direction, flight_iata, origin, destination, scheduled_time, delay_minutes FROM ev
WHERE EXISTS (SELECT 1 FROM routes r WHERE lower(trim(r.origin)) = ev.origin
                                     AND lower(trim(r.destination)) = ev.destination)
""")


def fill_critical_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events with an actual time, missing delay minutes as 0 and missing reasons as ``unspecified``."""
    events = load_flight_events(spark, base_dir)
    return routes.handle_nulls(events).select(
        "direction", "flight_iata", "airport_code", "scheduled_time", "actual_time", "delay_minutes", "delay_reason")


FILL_CRITICAL_NULLS_SQL = with_events("""
SELECT direction, flight_iata, airport_code, scheduled_time, actual_time,
       coalesce(delay_minutes, 0) AS delay_minutes, coalesce(delay_reason, 'unspecified') AS delay_reason
FROM ev WHERE actual_time IS NOT NULL
""")


def route_delay_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay duration statistics per airport pair and direction."""
    return reports.route_delay_stats(load_flight_events(spark, base_dir))


ROUTE_DELAY_STATS_SQL = with_events("""
SELECT origin, destination, direction, count(*) AS flights,
       count(*) FILTER (WHERE delay_minutes >= 15) AS delayed,
       avg(delay_minutes) AS avg_delay, min(delay_minutes) AS min_delay, max(delay_minutes) AS max_delay,
       stddev_samp(delay_minutes) AS stddev_delay,
       quantile_cont(delay_minutes, 0.5) AS p50_delay, quantile_cont(delay_minutes, 0.9) AS p90_delay
FROM ev GROUP BY origin, destination, direction
""")


def route_delay_percentiles_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay percentiles per airport pair, direction and month, which show seasonal drift."""
    return reports.monthly_route_percentiles(load_flight_events(spark, base_dir))


ROUTE_DELAY_PERCENTILES_BY_MONTH_SQL = with_events("""
SELECT origin, destination, direction, strftime(scheduled_time, '%Y-%m') AS month,
       coalesce(origin || '-' || destination IN ('jfk-lax', 'lax-sfo', 'ord-lax', 'dfw-mia'), false) AS documented,
       count(*) AS flights, quantile_cont(delay_minutes, 0.5) AS p50_delay,
       quantile_cont(delay_minutes, 0.9) AS p90_delay, quantile_cont(delay_minutes, 0.99) AS p99_delay
FROM ev WHERE scheduled_time IS NOT NULL AND delay_minutes IS NOT NULL GROUP BY ALL
""")


def route_delay_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of delays per route and direction in 15-minute bins."""
    return reports.route_delay_distribution(load_flight_events(spark, base_dir))


ROUTE_DELAY_DISTRIBUTION_SQL = with_events("""
SELECT origin, destination, direction, bin_start, flights,
       flights / sum(flights) OVER (PARTITION BY origin, destination, direction) AS share
FROM (SELECT origin, destination, direction, CAST(floor(delay_minutes / 15) * 15 AS INTEGER) AS bin_start,
             count(*) AS flights
      FROM ev WHERE delay_minutes IS NOT NULL GROUP BY ALL)
""")


def airline_delay_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """On-time performance per carrier and direction."""
    return reports.airline_delay_stats(load_flight_events(spark, base_dir))


AIRLINE_DELAY_STATS_SQL = with_events("""
SELECT airline_iata, direction, count(*) AS flights, count(*) FILTER (WHERE delay_minutes >= 15) AS delayed,
       100.0 * count(*) FILTER (WHERE delay_minutes >= 15) / count(*) AS pct_delayed,
       avg(delay_minutes) AS avg_delay
FROM ev GROUP BY airline_iata, direction
""")


def monthly_delay_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights, delays and average delay per calendar month and direction."""
    return reports.monthly_delay_trend(load_flight_events(spark, base_dir))


MONTHLY_DELAY_TREND_SQL = with_events("""
SELECT strftime(scheduled_time, '%Y-%m') AS month, direction, count(*) AS flights,
       count(*) FILTER (WHERE delay_minutes >= 15) AS delayed, avg(delay_minutes) AS avg_delay
FROM ev WHERE scheduled_time IS NOT NULL GROUP BY ALL
""")


def delay_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each delay reason occurs and its average delay, per direction."""
    return reports.delay_reason_counts(load_flight_events(spark, base_dir))


DELAY_REASON_COUNTS_SQL = with_events("""
SELECT direction, reason, count(*) AS flights, avg(delay_minutes) AS avg_delay
FROM (SELECT direction, delay_minutes,
             coalesce(nullif(lower(regexp_replace(delay_reason, '^\\s+|\\s+$', '', 'g')), ''), 'unspecified')
               AS reason
      FROM ev)
GROUP BY ALL
""")


def time_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar breakdown of every hour the flight data spans."""
    from contrail.operators.weather import time_dim

    return time_dim(read_table(spark, base_dir, "flight_records"))


def _hour_sql(col: str) -> str:
    from contrail.plans.sql_fragments import event_time_sql

    return f"date_trunc('hour', {event_time_sql(col)})"


TIME_DIMENSION_SQL = f"""
WITH h AS (SELECT {_hour_sql('departure.scheduledTime')} AS t FROM flight_records
           UNION ALL SELECT {_hour_sql('arrival.scheduledTime')} FROM flight_records),
     span AS (SELECT min(t) AS lo, max(t) AS hi FROM h)
SELECT hour_start, CAST(hour_start AS DATE) AS date, CAST(year(hour_start) AS INTEGER) AS year,
       CAST(quarter(hour_start) AS INTEGER) AS quarter, CAST(month(hour_start) AS INTEGER) AS month,
       CAST(day(hour_start) AS INTEGER) AS day, CAST(isodow(hour_start) AS INTEGER) AS weekday,
       CAST(hour(hour_start) AS INTEGER) AS hour
FROM span, LATERAL (SELECT unnest(range(lo, hi + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour_start)
WHERE lo IS NOT NULL
"""
