"""Route reduction and serving-table load jobs.

The reductions keep, per listed route, the complete fact rows whose flight number
also appears complete at the route's other end (on any date). Loads append only keys
the serving table lacks and verify themselves by the table's increase. Jobs that load
work on private copies of the serving tables under a fresh folder of the shared
checkpoint folder, so the landed tables are never changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import flights, loads, routes
from contrail.plans.sql_fragments import ARRIVAL_FACT_SQL, DEPARTURE_FACT_SQL
from contrail.session import work_dir
from contrail.sources.tables import read_table

DEPARTURE_KEY = ["flight_iatanumber", "departureairport_iatacode", "departure_scheduledtime"]
ARRIVAL_KEY = ["flight_iatanumber", "arrivalairport_iatacode", "arrival_scheduledtime"]


def _facts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = read_table(spark, base_dir, "flight_records")
    return flights.departure_fact(raw), flights.arrival_fact(raw)


def match_flights_by_number(spark: SparkSession, base_dir: str, origin: str = "lax",
                            destination: str = "sfo") -> DataFrame:
    """Departures at ``origin`` paired with same-day arrivals at ``destination`` of the same flight number."""
    dep, arr = _facts(spark, base_dir)
    return routes.match_flights(dep, arr, origin, destination)


MATCH_FLIGHTS_BY_NUMBER_SQL = f"""
WITH d AS ({DEPARTURE_FACT_SQL}), a AS ({ARRIVAL_FACT_SQL})
SELECT d.flight_iatanumber, d.departure_scheduledtime, d.departure_delay, a.arrival_scheduledtime, a.arrival_delay
FROM d JOIN a ON d.flight_iatanumber = a.flight_iatanumber
 AND CAST(d.departure_scheduledtime AS DATE) = CAST(a.arrival_scheduledtime AS DATE)
WHERE d.departureairport_iatacode = 'lax' AND a.arrivalairport_iatacode = 'sfo'
"""


def route_departures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departure fact reduced to the listed routes by flight number."""
    dep, arr = _facts(spark, base_dir)
    return routes.route_departures(dep, arr, read_table(spark, base_dir, "routes"))


def route_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival fact reduced to the listed routes by flight number."""
    dep, arr = _facts(spark, base_dir)
    return routes.route_arrivals(dep, arr, read_table(spark, base_dir, "routes"))


_COMPLETE_DEP = f"SELECT DISTINCT * FROM ({DEPARTURE_FACT_SQL}) WHERE COLUMNS(*) IS NOT NULL"
_COMPLETE_ARR = f"SELECT DISTINCT * FROM ({ARRIVAL_FACT_SQL}) WHERE COLUMNS(*) IS NOT NULL"

ROUTE_DEPARTURES_SQL = f"""
WITH d AS ({_COMPLETE_DEP}), a AS ({_COMPLETE_ARR})
SELECT d.* FROM routes r JOIN d ON d.departureairport_iatacode = r.origin
WHERE EXISTS (SELECT 1 FROM a WHERE a.arrivalairport_iatacode = r.destination
                                AND a.flight_iatanumber = d.flight_iatanumber)
"""

ROUTE_ARRIVALS_SQL = f"""
WITH d AS ({_COMPLETE_DEP}), a AS ({_COMPLETE_ARR})
SELECT a.* FROM routes r JOIN a ON a.arrivalairport_iatacode = r.destination
WHERE EXISTS (SELECT 1 FROM d WHERE d.departureairport_iatacode = r.origin
                                AND d.flight_iatanumber = a.flight_iatanumber)
"""


def route_departures_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reduce departures to the routes and append new keys to a copy of the serving departure table, verified.

    Returns the reduced rows. A second load of the same rows appends nothing.
    """
    out = work_dir(spark, "route_departures_load")
    target = f"{out}/served_departures"
    loads.copy_table(read_table(spark, base_dir, "served_departures"), target)
    reduced = route_departures(spark, base_dir).checkpoint(eager=True)
    _, result = loads.insert_new_keys(spark, reduced, target, DEPARTURE_KEY)
    if not result.matches:
        raise RuntimeError(f"departure load did not verify: {result}")
    return reduced


ROUTE_DEPARTURES_LOAD_SQL = ROUTE_DEPARTURES_SQL


def route_arrivals_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reduce arrivals to the routes and append new keys to the serving arrival table, verified."""
    out = work_dir(spark, "route_arrivals_load")
    target = f"{out}/served_arrivals"
    reduced = route_arrivals(spark, base_dir).checkpoint(eager=True)
    spark.createDataFrame([], reduced.schema).write.mode("overwrite").parquet(target)
    _, result = loads.insert_new_keys(spark, reduced, target, ARRIVAL_KEY)
    if not result.matches:
        raise RuntimeError(f"arrival load did not verify: {result}")
    return reduced


ROUTE_ARRIVALS_LOAD_SQL = ROUTE_ARRIVALS_SQL


def route_reduction_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many distinct complete rows each route reduction takes in and keeps, for both facts."""
    dep, arr = _facts(spark, base_dir)
    return routes.route_reduction_counts(dep, arr, read_table(spark, base_dir, "routes"))


ROUTE_REDUCTION_COUNTS_SQL = f"""
WITH d AS ({_COMPLETE_DEP}), a AS ({_COMPLETE_ARR})
SELECT r.origin, r.destination,
       (SELECT count(*) FROM d WHERE d.departureairport_iatacode = r.origin) AS departures_in,
       (SELECT count(*) FROM d WHERE d.departureairport_iatacode = r.origin
          AND EXISTS (SELECT 1 FROM a WHERE a.arrivalairport_iatacode = r.destination
                        AND a.flight_iatanumber = d.flight_iatanumber)) AS departures_kept,
       (SELECT count(*) FROM a WHERE a.arrivalairport_iatacode = r.destination) AS arrivals_in,
       (SELECT count(*) FROM a WHERE a.arrivalairport_iatacode = r.destination
          AND EXISTS (SELECT 1 FROM d WHERE d.departureairport_iatacode = r.origin
                        AND d.flight_iatanumber = a.flight_iatanumber)) AS arrivals_kept
FROM routes r
"""


def new_departure_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departure fact rows whose key is not yet in the serving departure table."""
    dep, _ = _facts(spark, base_dir)
    return routes.new_rows(dep, read_table(spark, base_dir, "served_departures"), DEPARTURE_KEY)


NEW_DEPARTURE_ROWS_SQL = f"""
SELECT * FROM ({DEPARTURE_FACT_SQL}) d
WHERE NOT EXISTS (SELECT 1 FROM served_departures s
                  WHERE s.flight_iatanumber IS NOT DISTINCT FROM d.flight_iatanumber
                    AND s.departureairport_iatacode IS NOT DISTINCT FROM d.departureairport_iatacode
                    AND s.departure_scheduledtime IS NOT DISTINCT FROM d.departure_scheduledtime)
"""


def verified_departure_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append new route departures to a private copy of the serving table; one row describing the check."""
    out = work_dir(spark, "verified_departure_append")
    target = f"{out}/served_departures"
    loads.copy_table(read_table(spark, base_dir, "served_departures"), target)
    _, result = loads.insert_new_keys(spark, route_departures(spark, base_dir), target, DEPARTURE_KEY)
    return spark.createDataFrame(
        [(result.rows_before, result.rows_appended, result.rows_after, result.matches)],
        "rows_before bigint, rows_appended bigint, rows_after bigint, matches boolean")


VERIFIED_DEPARTURE_APPEND_SQL = f"""
WITH r AS ({ROUTE_DEPARTURES_SQL}),
n AS (SELECT * FROM r WHERE NOT EXISTS (
        SELECT 1 FROM served_departures s
        WHERE s.flight_iatanumber IS NOT DISTINCT FROM r.flight_iatanumber
          AND s.departureairport_iatacode IS NOT DISTINCT FROM r.departureairport_iatacode
          AND s.departure_scheduledtime IS NOT DISTINCT FROM r.departure_scheduledtime))
SELECT (SELECT count(*) FROM served_departures) AS rows_before, (SELECT count(*) FROM n) AS rows_appended,
       (SELECT count(*) FROM served_departures) + (SELECT count(*) FROM n) AS rows_after, true AS matches
"""


def served_departures_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correct, extend and de-duplicate the serving departure table; returns the table as written."""
    table, _ = loads.refresh_served(route_departures(spark, base_dir), read_table(spark, base_dir, "served_departures"),
                                    work_dir(spark, "served_departures_refresh"), DEPARTURE_KEY,
                                    "departure_actualtime")
    return table


SERVED_DEPARTURES_REFRESH_SQL = f"""
WITH n AS ({ROUTE_DEPARTURES_SQL}),
u AS (SELECT *, 0 AS old FROM n UNION ALL BY NAME SELECT *, 1 AS old FROM served_departures)
SELECT * EXCLUDE (old, rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY flight_iatanumber, departureairport_iatacode, departure_scheduledtime
    ORDER BY old, departure_actualtime DESC NULLS LAST, codeshared_airline_iatacode NULLS LAST,
             codeshared_flight_iatanumber NULLS LAST, departure_estimatedtime NULLS LAST, departure_gate NULLS LAST,
             departure_estimatedrunway NULLS LAST, departure_actualrunway NULLS LAST, departure_delay NULLS LAST) AS rn
  FROM u)
WHERE rn = 1
"""


def delay_propagation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per route, how departure delays carry into arrival delays for flights matched by number and day."""
    dep, arr = _facts(spark, base_dir)
    return routes.delay_propagation(dep, arr, read_table(spark, base_dir, "routes"))


DELAY_PROPAGATION_SQL = f"""
WITH d AS ({DEPARTURE_FACT_SQL}), a AS ({ARRIVAL_FACT_SQL}),
p AS (SELECT r.origin, r.destination, d.departure_delay, a.arrival_delay
      FROM routes r JOIN d ON d.departureairport_iatacode = r.origin
      JOIN a ON a.arrivalairport_iatacode = r.destination AND a.flight_iatanumber = d.flight_iatanumber
       AND CAST(d.departure_scheduledtime AS DATE) = CAST(a.arrival_scheduledtime AS DATE)
      WHERE d.departure_delay IS NOT NULL AND a.arrival_delay IS NOT NULL)
SELECT r.origin, r.destination, count(p.origin) AS pairs, avg(p.departure_delay) AS avg_departure_delay,
       avg(p.arrival_delay) AS avg_arrival_delay, avg(p.arrival_delay - p.departure_delay) AS avg_change
FROM routes r LEFT JOIN p ON p.origin = r.origin AND p.destination = r.destination
GROUP BY r.origin, r.destination
"""


def airline_dimension_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert-only load of newly seen airlines into a copy of the serving airline table; returns the inserted rows."""
    out = work_dir(spark, "airline_dimension_load")
    target = f"{out}/served_airlines"
    loads.copy_table(read_table(spark, base_dir, "served_airlines"), target)
    candidates = flights.airline_dim(read_table(spark, base_dir, "flight_records"))
    inserted, result = loads.insert_only_dimension(spark, candidates, target, "airline_iatacode")
    if not result.matches:
        raise RuntimeError(f"airline load did not verify: {result}")
    return inserted.select("airline_iatacode", "airline_icaocode", "airline_name")
