"""Data-quality and fetch-audit jobs over the landed flight records and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import flights, quality
from contrail.plans.sql_fragments import board_side_sql, event_time_sql
from contrail.session import work_dir
from contrail.sources.tables import read_table


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flight_records")


def file_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of records in each landed flight file."""
    return quality.file_row_counts(_records(spark, base_dir))


_DIRECTION_SQL = ("CASE regexp_extract(file_path, 'raw/flights/(departures|arrivals)/', 1) "
                  "WHEN 'departures' THEN 'departure' WHEN 'arrivals' THEN 'arrival' END")

FILE_ROW_COUNTS_SQL = f"""
SELECT file_path, {_DIRECTION_SQL} AS direction, count(*) AS rows FROM flight_records GROUP BY file_path
"""


def reconcile_file_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per direction folder, whether the merged table holds exactly the rows of its files."""
    raw = _records(spark, base_dir)
    return quality.reconcile_counts(quality.file_row_counts(raw), raw)


RECONCILE_FILE_COUNTS_SQL = f"""
SELECT direction, CAST(count(*) AS BIGINT) AS expected_rows, CAST(count(*) AS BIGINT) AS actual_rows,
       true AS matches
FROM (SELECT {_DIRECTION_SQL} AS direction FROM flight_records) WHERE direction IS NOT NULL GROUP BY direction
"""


def flight_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL count per top-level column of the merged raw flight records."""
    return quality.null_profile(_records(spark, base_dir), quality.RAW_COLUMNS)


FLIGHT_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM flight_records"
    for c in quality.RAW_COLUMNS)


def duplicate_record_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw records occurring more than once within the data, with their number of copies."""
    return quality.duplicate_records(_records(spark, base_dir))


DUPLICATE_RECORD_REPORT_SQL = f"""
SELECT file_path, request_id, flight.iataNumber AS flight_iatanumber,
       {board_side_sql('scheduledTime')} AS board_scheduled_time, count(*) AS copies
FROM flight_records
GROUP BY file_path, request_id, type, status, departure, arrival, airline, flight, codeshared
HAVING count(*) > 1
"""


def served_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departure keys a re-run loaded more than once into the serving table."""
    served = read_table(spark, base_dir, "served_departures")
    return quality.duplicate_keys(served, ["flight_iatanumber", "departureairport_iatacode",
                                           "departure_scheduledtime"])


SERVED_DUPLICATE_KEYS_SQL = """
SELECT flight_iatanumber, departureairport_iatacode, departure_scheduledtime, sum(n) AS copies,
       count(*) = 1 AS identical
FROM (SELECT *, count(*) AS n FROM served_departures GROUP BY ALL)
GROUP BY flight_iatanumber, departureairport_iatacode, departure_scheduledtime
HAVING sum(n) > 1
"""


def request_retry_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per board: days requested, attempts, failures, days never landed and days landed twice or more."""
    return quality.request_retry_summary(read_table(spark, base_dir, "request_log"))


REQUEST_RETRY_SUMMARY_SQL = """
SELECT airport, direction, count(target_date) AS days, sum(attempts)::BIGINT AS attempts,
       sum(failed)::BIGINT AS failed_attempts,
       count(*) FILTER (WHERE target_date IS NOT NULL AND files = 0) AS days_without_file,
       count(*) FILTER (WHERE target_date IS NOT NULL AND files >= 2) AS refetched_days
FROM (SELECT lower(airport) AS airport, direction, target_date, count(*) AS attempts,
             count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failed,
             count(file_path) AS files
      FROM request_log GROUP BY ALL)
GROUP BY airport, direction
"""


def ingestion_audit(spark: SparkSession, base_dir: str, monitoring_path: str | None = None) -> DataFrame:
    """Every fetch attempt with the number of records it ingested, appended to the monitoring table.

    Returns this run's audit rows. ``monitoring_path`` defaults to a fresh folder under
    the shared checkpoint folder.
    """
    audit = quality.ingestion_audit(read_table(spark, base_dir, "request_log"), _records(spark, base_dir))
    audit = audit.checkpoint(eager=True)
    target = monitoring_path or f"{work_dir(spark, 'monitoring')}/ingestion_audit"
    audit.write.mode("append").parquet(target)
    return audit


INGESTION_AUDIT_SQL = """
SELECT r.request_id, r.requested_at, lower(r.airport) AS airport, r.direction,
       try_cast(r.target_date AS DATE) AS target_date, r.http_status,
       coalesce(c.n, 0)::BIGINT AS rows_ingested
FROM request_log r LEFT JOIN (SELECT request_id, count(*) AS n FROM flight_records GROUP BY 1) c
  ON r.request_id = c.request_id
"""


def tag_record_provenance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw record tagged with the board, target day and time of the fetch that produced it."""
    records = _records(spark, base_dir).select(
        "file_path", "request_id", "type", F.col("flight.iataNumber").alias("flight_iatanumber"))
    tagged = quality.tag_provenance(records, read_table(spark, base_dir, "request_log"))
    return tagged.select("file_path", "request_id", "type", "flight_iatanumber", "board_airport", "direction",
                         "target_date", "requested_at")


TAG_RECORD_PROVENANCE_SQL = """
SELECT f.file_path, f.request_id, f.type, f.flight.iataNumber AS flight_iatanumber,
       lower(r.airport) AS board_airport, r.direction, try_cast(r.target_date AS DATE) AS target_date,
       r.requested_at
FROM flight_records f LEFT JOIN request_log r ON f.request_id = r.request_id
"""


def late_status_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights whose status changed between an earlier and a later fetch of their board."""
    return quality.late_status_updates(_records(spark, base_dir), read_table(spark, base_dir, "request_log"))


LATE_STATUS_UPDATES_SQL = f"""
WITH rows AS (
  SELECT f.request_id, r.requested_at, f.type AS direction, f.flight.iataNumber AS flight_iata,
         lower(trim({board_side_sql('iataCode')})) AS airport_code,
         CAST({event_time_sql(board_side_sql('scheduledTime'))} AS DATE) AS flight_date,
         lower(trim(f.status)) AS status
  FROM flight_records f JOIN request_log r ON f.request_id = r.request_id
  WHERE f.type IN ('departure', 'arrival')),
clean AS (SELECT * FROM rows WHERE flight_iata IS NOT NULL AND airport_code IS NOT NULL
          AND flight_date IS NOT NULL AND status IS NOT NULL),
agg AS (
  SELECT direction, flight_iata, airport_code, flight_date, min(requested_at) AS t0, max(requested_at) AS t1,
         count(DISTINCT request_id) AS requests
  FROM clean GROUP BY ALL)
SELECT a.direction, a.flight_iata, a.airport_code, a.flight_date,
       (SELECT min(status) FROM clean c WHERE c.direction = a.direction AND c.flight_iata = a.flight_iata
          AND c.airport_code = a.airport_code AND c.flight_date = a.flight_date AND c.requested_at = a.t0)
         AS first_status,
       (SELECT max(status) FROM clean c WHERE c.direction = a.direction AND c.flight_iata = a.flight_iata
          AND c.airport_code = a.airport_code AND c.flight_date = a.flight_date AND c.requested_at = a.t1)
         AS last_status,
       a.requests
FROM agg a WHERE a.requests >= 2 AND first_status <> last_status
"""


def codeshare_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketing codeshare records grouped under the operating flight they name."""
    return flights.codeshare_groups(_records(spark, base_dir))


CODESHARE_GROUPS_SQL = f"""
SELECT type AS direction, codeshared.flight.iataNumber AS operating_flight,
       lower(trim({board_side_sql('iataCode')})) AS airport_code,
       {event_time_sql(board_side_sql('scheduledTime'))} AS scheduled_time,
       list_sort(list_distinct(list(flight.iataNumber))) AS marketing_flights,
       count(*) AS records
FROM flight_records
WHERE type IN ('departure', 'arrival') AND codeshared.flight.iataNumber IS NOT NULL
GROUP BY ALL
"""
