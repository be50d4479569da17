"""Jobs that enforce the flight record schema on raw response bodies.

Valid records go to the validated table and every rejected record or body goes to
quarantine with a reason; per response, valid rows plus indexed rejects account for
every array element or non-blank line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import responses
from contrail.plans.sql_fragments import event_time_sql
from contrail.schemas import FLIGHT_RECORD_KEYS
from contrail.session import work_dir
from contrail.sources.tables import read_table

RESPONSE_SCHEMA = "response_id bigint, file_path string, fetched_at timestamp_ntz, http_status int, body string"


def validate_responses(raw: DataFrame, out_dir: str) -> dict:
    """Write the validated records and the quarantine of rejects under ``out_dir``; returns their paths.

    Bodies are parsed and checked once: the checked records are written as one table
    partitioned by validity, whose two partitions are the validated table and the
    quarantine.
    """
    checked = responses.check_records(raw).withColumn("valid", F.col("reason").isNull())
    checked.write.mode("overwrite").partitionBy("valid").parquet(f"{out_dir}/checked")
    return {"validated": f"{out_dir}/checked/valid=true", "quarantine": f"{out_dir}/checked/valid=false",
            "checked": f"{out_dir}/checked"}


def _read_checked(spark: SparkSession, paths: dict, valid: bool) -> DataFrame:
    schema = responses.check_records(spark.createDataFrame([], RESPONSE_SCHEMA)).schema.add("valid", "boolean")
    table = spark.read.schema(schema).parquet(paths["checked"]).where(F.col("valid") == valid)
    return responses.valid_part(table) if valid else responses.rejected_part(table)


def parse_flight_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid flight records of the raw response bodies, after writing them and their rejects."""
    paths = validate_responses(read_table(spark, base_dir, "flight_responses"), work_dir(spark, "responses"))
    return _read_checked(spark, paths, True)


def rejected_flight_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined response content with a reason per rejected record or body."""
    paths = validate_responses(read_table(spark, base_dir, "flight_responses"), work_dir(spark, "responses"))
    return _read_checked(spark, paths, False)


def unknown_fields_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-level keys of raw records that the flight record schema does not know."""
    return responses.unknown_fields(read_table(spark, base_dir, "flight_responses"))


_RECORDS_SQL = r"""
WITH b AS (
  SELECT response_id, body, regexp_full_match(body, '\s*') AS blank,
         NOT regexp_full_match(body, '\s*') AND regexp_matches(body, '^\s*\[') AS is_array
  FROM flight_responses),
arr AS (SELECT response_id, body FROM b WHERE is_array AND json_valid(body)),
elems AS (
  SELECT response_id, CAST(generate_subscripts(json_extract(body, '$[*]'), 1) - 1 AS INTEGER) AS record_index,
         CAST(unnest(json_extract(body, '$[*]')) AS VARCHAR) AS raw
  FROM arr),
lns AS (
  SELECT response_id, list_filter(string_split(body, chr(10)), lambda x: regexp_matches(x, '\S')) AS ls
  FROM b WHERE NOT blank AND NOT is_array),
lines AS (
  SELECT response_id, CAST(generate_subscripts(ls, 1) - 1 AS INTEGER) AS record_index, unnest(ls) AS raw FROM lns),
recs AS (SELECT * FROM elems UNION ALL SELECT * FROM lines),
parsed AS (SELECT *, json_valid(raw) AS ok FROM recs)
"""


def _type_ok_sql(path: str, kind: str) -> str:
    t = f"json_type(CASE WHEN ok THEN raw END, '{path}')"
    fits = {"object": "('OBJECT')", "integer": "('BIGINT', 'UBIGINT')", "string": "('VARCHAR')"}[kind]
    return f"({t} IS NULL OR {t} = 'NULL' OR {t} IN {fits})"


_TYPES_OK_SQL = " AND ".join(_type_ok_sql(p, k) for p, k in responses.FIELD_CHECKS)


def _side_sql(field: str, fn: str = "json_extract_string") -> str:
    return (f"(CASE json_extract_string(raw, '$.type') WHEN 'departure' THEN {fn}(raw, '$.departure.{field}') "
            f"WHEN 'arrival' THEN {fn}(raw, '$.arrival.{field}') END)")


_REASON_SQL = f"""
CASE WHEN NOT ok THEN 'unparseable'
     WHEN json_type(CASE WHEN ok THEN raw END) <> 'OBJECT' THEN 'not a record'
     WHEN NOT ({_TYPES_OK_SQL}) THEN 'wrong type'
     WHEN NOT coalesce(json_extract_string(raw, '$.type') IN ('arrival', 'departure')
                  AND json_extract_string(raw, '$.status') IS NOT NULL
                  AND json_extract_string(raw, '$.flight.iataNumber') IS NOT NULL
                  AND {_side_sql('scheduledTime')} IS NOT NULL, false) THEN 'missing required field'
END
"""

PARSE_FLIGHT_RESPONSES_SQL = _RECORDS_SQL + f"""
, checked AS (SELECT *, {_REASON_SQL} AS reason FROM parsed)
SELECT response_id, record_index, json_extract_string(raw, '$.type') AS type,
       json_extract_string(raw, '$.status') AS status,
       json_extract_string(raw, '$.flight.iataNumber') AS flight_iatanumber,
       json_extract_string(raw, '$.airline.iataCode') AS airline_iatacode,
       {_side_sql('iataCode')} AS airport_code,
       {event_time_sql(_side_sql('scheduledTime'))} AS scheduled_time,
       CAST({_side_sql('delay', 'json_extract')} AS BIGINT) AS delay
FROM checked WHERE reason IS NULL
"""

REJECTED_FLIGHT_RECORDS_SQL = _RECORDS_SQL + f"""
, checked AS (SELECT *, {_REASON_SQL} AS reason FROM parsed)
SELECT response_id, record_index, reason, CASE WHEN ok THEN CAST(json(raw) AS VARCHAR) ELSE raw END AS raw
FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT response_id, NULL, CASE WHEN blank THEN 'empty body' ELSE 'unparseable' END, body
FROM b WHERE blank OR (is_array AND NOT json_valid(body))
"""

_KNOWN = ", ".join(f"'{k}'" for k in FLIGHT_RECORD_KEYS)

UNKNOWN_FIELDS_REPORT_SQL = _RECORDS_SQL + f"""
, keys AS (SELECT response_id, unnest(json_keys(raw)) AS field_name
           FROM parsed WHERE ok AND json_type(CASE WHEN ok THEN raw END) = 'OBJECT')
SELECT field_name, count(*) AS records, count(DISTINCT response_id) AS responses
FROM keys WHERE field_name NOT IN ({_KNOWN}) GROUP BY field_name
"""
