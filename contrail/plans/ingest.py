"""Ingestion jobs: range validation, request planning and raw landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import ingest
from contrail.session import work_dir
from contrail.sources.tables import read_table

# The validation clock of the planning jobs.
AS_OF = "2024-10-13 12:00:00"


def date_range_check(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Validate the requested date ranges against the one-year look-back.

    Each row's result is also written as a JSON object holding only its present keys,
    the form in which the check hands its answer to the request planner.
    """
    checked = ingest.validate_date_ranges(read_table(spark, base_dir, "date_ranges"), as_of).checkpoint(eager=True)
    ingest.validation_json(checked).write.mode("overwrite").text(f"{work_dir(spark, 'date_range_check')}/results")
    return checked


_FORMS = (
    (r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"),
    (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"),
    (r"[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", "%m-%d-%Y"),
    (r"[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", "%Y/%m/%d"),
)


def _parse_sql(col: str) -> str:
    arms = " ".join(f"WHEN regexp_full_match({col}, '{shape}') THEN CAST(try_strptime({col}, '{fmt}') AS DATE)"
                    for shape, fmt in _FORMS)
    return f"(CASE {arms} END)"


DATE_RANGE_CHECK_SQL = f"""
WITH p AS (SELECT start_date, end_date, {_parse_sql('start_date')} AS s, {_parse_sql('end_date')} AS e,
                  TIMESTAMP '2024-10-13 12:00:00' - INTERVAL 1 YEAR AS cutoff
           FROM date_ranges)
SELECT start_date, end_date,
       CASE WHEN s IS NOT NULL AND e IS NOT NULL AND CAST(s AS TIMESTAMP) >= cutoff THEN s END AS valid_start_date,
       CASE WHEN s IS NOT NULL AND e IS NOT NULL AND CAST(s AS TIMESTAMP) >= cutoff
                 AND CAST(e AS TIMESTAMP) >= cutoff THEN e END AS valid_end_date,
       CASE WHEN s IS NULL THEN 'Date ''' || coalesce(start_date, '') || ''' does not match any recognized format.'
            WHEN e IS NULL THEN 'Date ''' || coalesce(end_date, '') || ''' does not match any recognized format.'
            WHEN CAST(s AS TIMESTAMP) < cutoff THEN 'Start date is more than 1 year ago.'
            WHEN CAST(e AS TIMESTAMP) < cutoff THEN 'End date is more than 1 year ago.' END AS error
FROM p
"""


def plan_board_requests(spark: SparkSession, base_dir: str, as_of: str = AS_OF,
                        template: str = ingest.BOARD_URL_TEMPLATE) -> DataFrame:
    """One board request per airport, direction and day of the valid requested ranges."""
    checked = ingest.validate_date_ranges(read_table(spark, base_dir, "date_ranges"), as_of)
    return ingest.plan_requests(checked, read_table(spark, base_dir, "boards"), template)


PLAN_BOARD_REQUESTS_SQL = f"""
WITH c AS ({DATE_RANGE_CHECK_SQL}),
days AS (SELECT DISTINCT CAST(unnest(generate_series(valid_start_date, valid_end_date, INTERVAL 1 DAY)) AS DATE) AS d
         FROM c WHERE valid_start_date IS NOT NULL AND valid_end_date IS NOT NULL
           AND valid_start_date <= valid_end_date),
b AS (SELECT DISTINCT lower(airport) AS airport, direction FROM boards)
SELECT b.airport, b.direction, days.d AS request_date,
       'https://flights.example.invalid/v1/' || b.direction || 's?code=' || b.airport || '&date='
         || strftime(days.d, '%Y-%m-%d') AS url
FROM days, b
"""


def backfill_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The request list of the next ingestion run: every board and day that is still missing, and why."""
    boards, log, records = (read_table(spark, base_dir, name) for name in ("boards", "request_log", "flight_records"))
    return ingest.backfill_requests(boards, log, records)


BACKFILL_REQUESTS_SQL = """
WITH l AS (SELECT lower(airport) AS airport, direction, request_id, file_path,
                  CASE WHEN regexp_full_match(target_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN try_cast(target_date AS DATE) END AS d FROM request_log),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM l),
b AS (SELECT DISTINCT lower(airport) AS airport, direction FROM boards),
s AS (SELECT b.airport, b.direction, days.d, count(l.d) AS attempts, count(l.file_path) AS files,
             count(*) FILTER (WHERE l.request_id IN (SELECT request_id FROM flight_records
                                                     WHERE request_id IS NOT NULL)) AS landed
      FROM b CROSS JOIN days LEFT JOIN l ON l.airport = b.airport AND l.direction = b.direction AND l.d = days.d
      GROUP BY ALL)
SELECT airport, direction, d AS request_date,
       'https://flights.example.invalid/v1/' || direction || 's?code=' || airport || '&date='
         || strftime(d, '%Y-%m-%d') AS url, attempts,
       CASE WHEN attempts = 0 THEN 'not requested' WHEN files = 0 THEN 'failed' ELSE 'no records' END AS reason
FROM s WHERE landed = 0
"""


def land_raw_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land raw response bodies unchanged by direction, airport and date; returns the landed rows."""
    parsed = ingest.parse_landing_path(read_table(spark, base_dir, "flight_responses"))
    path = f"{work_dir(spark, 'landing')}/flights"
    ingest.land_raw(parsed, path)
    schema = "response_id bigint, body string, direction string, airport string, request_date date"
    return spark.read.schema(schema).parquet(path).select("response_id", "direction", "airport", "request_date",
                                                         "body")


LAND_RAW_RESPONSES_SQL = """
SELECT response_id,
       regexp_extract(file_path, 'landing/flights/([a-z]+)s/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS direction,
       lower(regexp_extract(file_path, 'landing/flights/([a-z]+)s/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2))
         AS airport,
       try_cast(regexp_extract(file_path, 'landing/flights/([a-z]+)s/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 3)
         AS DATE) AS request_date,
       body
FROM flight_responses
"""
