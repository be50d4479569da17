"""Jobs that set delays against the circumstances of the flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import comparisons
from contrail.operators.quality import dedupe_flights
from contrail.plans.conformance import FLIGHT_CONFORMANCE_BUILD_SQL
from contrail.plans.enrichment import load_weather_hourly
from contrail.plans.events import load_flight_events
from contrail.plans.sql_fragments import WEATHER_HOURLY_SQL


def carrier_delays_adjusted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each carrier's delayed flights against those to be expected at its airports, hours and weather."""
    return comparisons.carrier_delays(dedupe_flights(load_flight_events(spark, base_dir)),
                                      load_weather_hourly(spark, base_dir, ()))


_FLIGHTS_WITH_WEATHER = f"""
WITH wh AS ({WEATHER_HOURLY_SQL}),
f AS (SELECT ev.*, wh.* EXCLUDE (airport_code), wh.airport_code IS NOT NULL AS observed
      FROM ({FLIGHT_CONFORMANCE_BUILD_SQL}) ev LEFT JOIN wh ON wh.airport_code = ev.airport_code
       AND wh.obs_date = CAST(ev.scheduled_time AS DATE) AND wh.obs_hour = hour(ev.scheduled_time))"""

CARRIER_DELAYS_ADJUSTED_SQL = f"""{_FLIGHTS_WITH_WEATHER},
s AS (SELECT airline_iata, direction, coalesce(delay_minutes >= 15, false)::INT AS late,
             avg(coalesce(delay_minutes >= 15, false)::INT) OVER (
                 PARTITION BY direction, airport_code, hour(scheduled_time), coalesce(condition, 'unknown')) AS share
      FROM f WHERE codeshared_flight_iatanumber IS NULL)
SELECT airline_iata, direction, count(*) AS flights, sum(late) AS delayed, sum(share) AS expected_delayed,
       CASE WHEN sum(share) > 0 THEN sum(late) / sum(share) END AS delay_ratio
FROM s GROUP BY ALL
"""


def delay_weather_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How closely delays follow temperature, wind, humidity, precipitation and visibility at each airport."""
    return comparisons.delay_weather_correlation(
        dedupe_flights(load_flight_events(spark, base_dir)),
        load_weather_hourly(spark, base_dir, comparisons.MEASURES))


DELAY_WEATHER_CORRELATION_SQL = f"""{_FLIGHTS_WITH_WEATHER},
m AS ({" UNION ALL ".join(
    f"SELECT airport_code, direction, '{m}' AS measure, coalesce(delay_minutes, 0)::DOUBLE AS x, {m}::DOUBLE AS y "
    f"FROM f WHERE observed AND isfinite({m}::DOUBLE)" for m in comparisons.MEASURES)}),
r AS (SELECT *, rank() OVER (PARTITION BY airport_code, direction, measure ORDER BY x)
                + (count(*) OVER (PARTITION BY airport_code, direction, measure, x) - 1) / 2 AS rx,
             rank() OVER (PARTITION BY airport_code, direction, measure ORDER BY y)
                + (count(*) OVER (PARTITION BY airport_code, direction, measure, y) - 1) / 2 AS ry FROM m)
SELECT airport_code, direction, measure, count(*) AS flights,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 6) END AS correlation,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(rx, ry), 6) END AS rank_correlation
FROM r GROUP BY ALL
"""
