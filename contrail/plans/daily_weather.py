"""Daily weather jobs: standardize the envelopes, label each route-day and attach it to departures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import enrich
from contrail.operators.weather import daily_conditions, route_from_path, weather_daily
from contrail.plans.events import load_flight_events
from contrail.plans.sql_fragments import with_events
from contrail.session import work_dir
from contrail.sources.sinks import replace_partitioned, write_layer
from contrail.sources.tables import read_layer, read_table


def build_weather_daily(envelopes: DataFrame, out_dir: str, fmt: str = "parquet") -> dict:
    """Envelopes to conformance, standardized, curated per-route and serving per-route tables.

    The per-route tables are partitions of one write (``route=...`` folders), so all
    routes are handled by one distributed job instead of a loop over routes. Curated
    exports are replaced on a re-run; serving tables are appended to.
    """
    spark = envelopes.sparkSession
    paths = {
        "conformance": f"{out_dir}/conformance/weather_envelopes",
        "standardized": f"{out_dir}/standardized/weather_daily",
        "curated": f"{out_dir}/curated/weather_daily",
        "serving": f"{out_dir}/serving/weather_daily",
    }
    conformed = envelopes.withColumn("route", route_from_path(F.col("file_path")))
    replace_partitioned(conformed, paths["conformance"], ["route"], fmt)
    write_layer(weather_daily(envelopes), paths["standardized"], fmt)
    standardized = read_layer(spark, paths["standardized"], fmt)
    replace_partitioned(standardized, paths["curated"], ["route"])
    standardized.hint("rebalance", "route").write.mode("append").partitionBy("route").parquet(paths["serving"])
    return paths


def weather_daily_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardize the daily weather envelopes, export and serve them per route; returns the standardized rows."""
    paths = build_weather_daily(read_table(spark, base_dir, "weather_daily"), work_dir(spark, "weather_daily"))
    return spark.read.parquet(paths["standardized"])


_ROUTE_SQL = "lower(regexp_extract(file_path, 'raw/weather/([^/]+)/', 1))"
_DAY_SQL = "CASE WHEN regexp_full_match(o.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(o.date AS DATE) END"

WEATHER_DAILY_BUILD_SQL = f"""
SELECT {_ROUTE_SQL} AS route, {_DAY_SQL} AS date, o.prcp AS avg_precipitation_mm,
       o.pres AS avg_sealevel_airpressure, o.tavg AS avg_temperature, o.tmax AS max_temperature,
       o.tmin AS min_temperature, o.wspd AS avg_wind_speed
FROM (SELECT file_path, unnest(data) AS o FROM weather_daily)
"""


def daily_weather_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One weather condition label per route and day."""
    return daily_conditions(read_table(spark, base_dir, "weather_daily"))


_MISSING_P = "(p IS NULL OR isnan(p))"
_MISSING_W = "(w IS NULL OR isnan(w))"

DAILY_WEATHER_CONDITIONS_SQL = f"""
SELECT route, date, p AS avg_precipitation_mm, w AS avg_wind_speed,
       CASE WHEN {_MISSING_P} AND {_MISSING_W} THEN 'unknown'
            WHEN NOT {_MISSING_P} AND NOT {_MISSING_W} AND p >= 10 AND w >= 30 THEN 'storm'
            WHEN NOT {_MISSING_P} AND p >= 2.5 THEN 'rain'
            WHEN NOT {_MISSING_W} AND w >= 30 THEN 'wind'
            ELSE 'clear' END AS condition
FROM (
  SELECT route, date, o.prcp AS p, o.wspd AS w,
         row_number() OVER (PARTITION BY route, date ORDER BY fetched_at DESC, envelope_id DESC, pos ASC) AS rn
  FROM (SELECT {_ROUTE_SQL} AS route, fetched_at, envelope_id, unnest(data) AS o,
               generate_subscripts(data, 1) AS pos
        FROM weather_daily)
  CROSS JOIN LATERAL (SELECT {_DAY_SQL} AS date)
  WHERE date IS NOT NULL)
WHERE rn = 1
"""


def daily_weather_departures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every departure event with its route's daily weather on the departure day."""
    departures = load_flight_events(spark, base_dir).where(F.col("direction") == "departure")
    return enrich.join_daily_weather(departures, daily_conditions(read_table(spark, base_dir, "weather_daily")))


DAILY_WEATHER_DEPARTURES_SQL = with_events(f"""
, dc AS ({DAILY_WEATHER_CONDITIONS_SQL})
SELECT ev.flight_iata, ev.origin, ev.destination, ev.departure_date, ev.delay_minutes,
       dc.avg_precipitation_mm, dc.avg_wind_speed, coalesce(dc.condition, 'unknown') AS condition
FROM ev LEFT JOIN dc ON dc.route = ev.origin || '-' || ev.destination AND dc.date = ev.departure_date
WHERE ev.direction = 'departure'
""")
