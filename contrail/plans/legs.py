"""Jobs on operated flights: each flight once, whatever the boards and codeshares say, and missed connections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import legs
from contrail.operators.quality import dedupe_flights
from contrail.plans.conformance import FLIGHT_CONFORMANCE_BUILD_SQL
from contrail.plans.enrichment import load_weather_hourly
from contrail.plans.events import load_flight_events
from contrail.plans.sql_fragments import WEATHER_HOURLY_SQL
from contrail.session import work_dir
from contrail.sources.sinks import publish


def flight_legs_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the table of operated flights, one row per flight and day, and return it as stored."""
    found = legs.flight_legs(dedupe_flights(load_flight_events(spark, base_dir)))
    return publish(found, f"{work_dir(spark, 'legs')}/flight_legs")


FLIGHT_LEGS_BUILD_SQL = f"""
WITH ev AS (SELECT *, coalesce(codeshared_flight_iatanumber, flight_iata) AS operating_flight
            FROM ({FLIGHT_CONFORMANCE_BUILD_SQL})),
one AS (SELECT *, row_number() OVER (PARTITION BY operating_flight, origin, destination, departure_date, direction
                                     ORDER BY codeshared_flight_iatanumber IS NOT NULL, flight_iata NULLS LAST) AS rn
        FROM ev),
k AS (SELECT operating_flight, origin, destination, departure_date,
             CASE WHEN count(DISTINCT direction) = 2 THEN 'both' ELSE min(direction) END AS boards,
             count(DISTINCT flight_iata) FILTER (WHERE flight_iata <> operating_flight) AS marketing_flights
      FROM ev WHERE operating_flight IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
                AND departure_date IS NOT NULL GROUP BY ALL)
SELECT k.*, d.scheduled_time AS scheduled_departure, d.actual_time AS actual_departure,
       d.delay_minutes AS departure_delay, a.scheduled_time AS scheduled_arrival, a.actual_time AS actual_arrival,
       a.delay_minutes AS arrival_delay
FROM k LEFT JOIN (SELECT * FROM one WHERE rn = 1 AND direction = 'departure') d
            USING (operating_flight, origin, destination, departure_date)
       LEFT JOIN (SELECT * FROM one WHERE rn = 1 AND direction = 'arrival') a
            USING (operating_flight, origin, destination, departure_date)
"""


def missed_connections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Onward connections lost to delays per origin, hub and destination, and those lost in adverse weather."""
    return legs.missed_connections(flight_legs_build(spark, base_dir), load_weather_hourly(spark, base_dir, ()))


MISSED_CONNECTIONS_SQL = f"""
WITH legs AS ({FLIGHT_LEGS_BUILD_SQL}),
wh AS ({WEATHER_HOURLY_SQL}),
p AS (SELECT i.origin, i.destination AS hub, o.destination,
             o.actual_departure < i.actual_arrival + INTERVAL 45 MINUTE AS lost,
             EXISTS (SELECT 1 FROM wh WHERE wh.airport_code = i.destination AND wh.obs_hour = hour(i.scheduled_arrival)
                     AND wh.obs_date = CAST(i.scheduled_arrival AS DATE)
                     AND wh.condition IN ('fog', 'wind', 'rain', 'storm')) AS bad
      FROM legs i JOIN legs o ON o.origin = i.destination AND o.destination <> i.origin
       AND o.scheduled_departure BETWEEN i.scheduled_arrival + INTERVAL 45 MINUTE
                                     AND i.scheduled_arrival + INTERVAL 240 MINUTE
      WHERE i.actual_arrival IS NOT NULL AND o.actual_departure IS NOT NULL)
SELECT origin, hub, destination, count(*) AS connections, count(*) FILTER (WHERE lost) AS missed,
       count(*) FILTER (WHERE lost AND bad) AS missed_in_weather,
       100.0 * count(*) FILTER (WHERE lost) / count(*) AS pct_missed
FROM p GROUP BY ALL
"""
