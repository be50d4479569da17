"""Jobs that trace delays and cancellations to weather, and build the features of delay forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import impact
from contrail.operators.quality import dedupe_flights
from contrail.plans.conformance import FLIGHT_CONFORMANCE_BUILD_SQL
from contrail.plans.enrichment import load_weather_hourly
from contrail.plans.events import load_flight_events
from contrail.plans.sql_fragments import WEATHER_HOURLY_SQL, board_side_sql, event_time_sql
from contrail.session import checkpoint_root, work_dir
from contrail.sources.sinks import publish
from contrail.sources.tables import read_table


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """De-duplicated flight events, and the weather condition of every airport and hour."""
    return dedupe_flights(load_flight_events(spark, base_dir)), load_weather_hourly(spark, base_dir, ())


_EVENTS_AND_WEATHER = f"""
WITH ev AS ({FLIGHT_CONFORMANCE_BUILD_SQL}),
wh AS (SELECT airport_code, obs_date + obs_hour * INTERVAL 1 HOUR AS t, condition FROM ({WEATHER_HOURLY_SQL}))"""


def weather_episode_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spells of adverse weather per airport, with the flights they delayed meanwhile and just after."""
    return impact.episode_impact(*_inputs(spark, base_dir))


WEATHER_EPISODE_IMPACT_SQL = f"""{_EVENTS_AND_WEATHER},
runs AS (SELECT *, t - row_number() OVER (PARTITION BY airport_code ORDER BY t) * INTERVAL 1 HOUR AS run
         FROM wh WHERE condition IN ('fog', 'wind', 'rain', 'storm')),
ep AS (SELECT airport_code, min(t) AS start_hour, max(t) AS end_hour, count(*) AS hours,
              list_sort(list_distinct(list(condition))) AS conditions
       FROM runs GROUP BY airport_code, run),
f AS (SELECT ep.*, ev.scheduled_time < end_hour + INTERVAL 1 HOUR AS during, ev.delay_minutes >= 15 AS late
      FROM ep LEFT JOIN ev ON ev.airport_code = ep.airport_code AND ev.scheduled_time >= start_hour
       AND ev.scheduled_time < end_hour + INTERVAL 4 HOUR)
SELECT airport_code, start_hour, end_hour, hours, conditions,
       count(*) FILTER (WHERE during) AS flights, count(*) FILTER (WHERE during AND late) AS delayed,
       count(*) FILTER (WHERE NOT during) AS flights_after, count(*) FILTER (WHERE NOT during AND late) AS delayed_after
FROM f GROUP BY ALL
"""


def delay_root_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights with both ends known, and whether weather at the origin, the destination or both explains the delay."""
    return impact.delay_causes(*_inputs(spark, base_dir))


DELAY_ROOT_CAUSES_SQL = f"""{_EVENTS_AND_WEATHER},
f AS (SELECT ev.*, coalesce(wh.condition, 'unknown') AS condition FROM ev
      LEFT JOIN wh ON wh.airport_code = ev.airport_code AND wh.t = date_trunc('hour', ev.scheduled_time)),
p AS (SELECT d.flight_iata, d.origin, d.destination, d.departure_date, d.delay_minutes AS departure_delay,
             a.delay_minutes AS arrival_delay, d.condition AS origin_condition, a.condition AS destination_condition,
             d.condition IN ('fog', 'wind', 'rain', 'storm') AS o, a.condition IN ('fog', 'wind', 'rain', 'storm') AS t
      FROM f d JOIN f a ON d.direction = 'departure' AND a.direction = 'arrival' AND d.flight_iata = a.flight_iata
       AND d.origin = a.origin AND d.destination = a.destination AND d.departure_date = a.departure_date)
SELECT * EXCLUDE (o, t),
       CASE WHEN arrival_delay IS NULL OR arrival_delay < 15 THEN 'not delayed' WHEN o AND t THEN 'both'
            WHEN o THEN 'origin' WHEN t THEN 'destination' ELSE 'other' END AS delay_cause
FROM p
"""


def cancellations_by_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often flights are cancelled or diverted under each weather condition."""
    return impact.cancellations_by_weather(read_table(spark, base_dir, "flight_records"),
                                           load_weather_hourly(spark, base_dir, ()))


CANCELLATIONS_BY_WEATHER_SQL = f"""
WITH wh AS ({WEATHER_HOURLY_SQL}),
f AS (SELECT type AS direction, flight.iataNumber AS flight_iata, lower(trim({board_side_sql('iataCode')})) AS airport,
             {event_time_sql(board_side_sql('scheduledTime'))} AS t,
             coalesce(bool_or(lower(trim(status)) = 'cancelled'), false) AS c,
             coalesce(bool_or(lower(trim(status)) = 'diverted'), false) AS d
      FROM flight_records WHERE type IN ('departure', 'arrival') GROUP BY ALL)
SELECT direction, coalesce(wh.condition, 'unknown') AS weather_condition, count(*) AS flights,
       count(*) FILTER (WHERE c) AS cancelled, count(*) FILTER (WHERE d AND NOT c) AS diverted,
       100.0 * count(*) FILTER (WHERE c) / count(*) AS pct_cancelled,
       100.0 * count(*) FILTER (WHERE d AND NOT c) / count(*) AS pct_diverted
FROM f LEFT JOIN wh ON wh.airport_code = f.airport AND wh.obs_date = CAST(t AS DATE) AND wh.obs_hour = hour(t)
WHERE flight_iata IS NOT NULL AND airport IS NOT NULL AND t IS NOT NULL
GROUP BY ALL
"""


def delay_feature_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the feature table for delay forecasts, one row per departure, and return it as stored."""
    checkpoint_root(spark)
    events, hourly = _inputs(spark, base_dir)
    return publish(impact.delay_features(events.checkpoint(), hourly), f"{work_dir(spark, 'features')}/delay_features")


DELAY_FEATURE_BUILD_SQL = f"""{_EVENTS_AND_WEATHER},
d AS (SELECT *, coalesce(delay_minutes >= 15, false) AS delayed FROM ev
      WHERE direction = 'departure' AND scheduled_time IS NOT NULL),
carrier AS (SELECT a.k, a.day, count(*) AS n, avg(CAST(b.delayed AS INT)) AS share
            FROM (SELECT DISTINCT airline_iata AS k, departure_date AS day FROM d) a
            JOIN d b ON b.airline_iata = a.k AND b.departure_date BETWEEN a.day - 28 AND a.day - 1 GROUP BY ALL),
route AS (SELECT a.k, a.l, a.day, count(*) AS n, avg(CAST(b.delayed AS INT)) AS share
          FROM (SELECT DISTINCT airport_code AS k, destination AS l, departure_date AS day FROM d) a
          JOIN d b ON b.airport_code = a.k AND b.destination = a.l AND b.departure_date BETWEEN a.day - 28 AND a.day - 1
          GROUP BY ALL)
SELECT d.flight_iata, d.airport_code, d.destination, d.airline_iata, d.departure_date, d.scheduled_time,
       coalesce(carrier.n, 0) AS carrier_flights, carrier.share AS carrier_delayed_share,
       coalesce(route.n, 0) AS route_flights, route.share AS route_delayed_share,
       coalesce(wh.condition, 'unknown') AS weather_before, d.delayed
FROM d LEFT JOIN carrier ON carrier.k = d.airline_iata AND carrier.day = d.departure_date
LEFT JOIN route ON route.k = d.airport_code AND route.l = d.destination AND route.day = d.departure_date
LEFT JOIN wh ON wh.airport_code = d.airport_code AND wh.t = date_trunc('hour', d.scheduled_time) - INTERVAL 1 HOUR
"""
