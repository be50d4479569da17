"""Data-quality checks, de-duplication and fetch auditing over raw flight records.

Checks return tables rather than printing or raising, so a mismatch is recorded in
the output and the job carries on. Every check is an aggregation that Spark
combines map-side; none collects a group's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.times import normalize_code, parse_event_time
from contrail.operators.common import null_safe_equal
from contrail.operators.flights import FLIGHT_EVENT_COLUMNS, board_side

RAW_COLUMNS = ("file_path", "request_id", "type", "status", "departure", "arrival", "airline", "flight", "codeshared")


def folder_direction(path: Column) -> Column:
    """``departure`` or ``arrival`` from the folder after ``raw/flights/`` of a landed file path."""
    folder = F.regexp_extract(path, r"raw/flights/(departures|arrivals)/", 1)
    return F.when(folder != "", F.regexp_replace(folder, "s$", ""))


def file_row_counts(raw: DataFrame) -> DataFrame:
    """Rows per landed file (repeats counted), with the direction folder it lies in."""
    return raw.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows")).select(
        "file_path", folder_direction(F.col("file_path")).alias("direction"), "rows")


def reconcile_counts(file_counts: DataFrame, merged: DataFrame) -> DataFrame:
    """Per direction folder: summed per-file counts against the merged table's rows, and whether they agree."""
    expected = file_counts.groupBy("direction").agg(F.sum("rows").alias("expected_rows"))
    actual = (merged.select(folder_direction(F.col("file_path")).alias("direction"))
              .groupBy("direction").agg(F.count(F.lit(1)).alias("actual_rows")))
    joined = expected.join(actual, "direction", "full_outer").where(F.col("direction").isNotNull())
    exp = F.coalesce(F.col("expected_rows"), F.lit(0)).cast("bigint")
    act = F.coalesce(F.col("actual_rows"), F.lit(0)).cast("bigint")
    return joined.select("direction", exp.alias("expected_rows"), act.alias("actual_rows"),
                         (exp == act).alias("matches"))


def null_profile(df: DataFrame, columns=None, nested: bool = False) -> DataFrame:
    """NULL count per column in one pass.

    By default per top-level column, where a struct counts only when wholly NULL. With
    ``nested`` every struct member is profiled too, under its dotted name (a member
    counts as NULL also when its parent struct is NULL).
    """
    from pyspark.sql import types as T

    def paths(schema: T.StructType, prefix: str = ""):
        for field in schema.fields:
            name = f"{prefix}{field.name}"
            yield name
            if nested and isinstance(field.dataType, T.StructType):
                yield from paths(field.dataType, f"{name}.")

    top = list(columns or df.columns)
    selected = T.StructType([f for f in df.schema.fields if f.name in top])
    cols = list(paths(selected))
    aliases = [c.replace(".", "__") for c in cols]
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(a) for c, a in zip(cols, aliases)])
    out = counts.unpivot([], aliases, "column_name", "null_count")
    return out.withColumn("column_name", F.regexp_replace("column_name", "__", "."))


def repeated_rows(df: DataFrame, *shown: Column | str) -> DataFrame:
    """The ``shown`` values of rows whose exact copy occurs more than once, with the number of copies.

    Rows are told apart by the SHA-256 digest of all their columns, nested members and NULLs
    included, so one shuffle carries the shown values and 32 bytes a row instead of whole
    records. Columns hold texts, whole numbers or structs of them.
    """
    whole = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    rows = df.select(*shown, F.unhex(F.sha2(whole, 256)).alias("_digest"))
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1).drop("_digest")


def duplicate_records(raw: DataFrame) -> DataFrame:
    """Groups of records equal in every column (nested members compared one by one), with their size."""
    return repeated_rows(raw, "file_path", "request_id", F.col("flight.iataNumber").alias("flight_iatanumber"),
                         board_side("scheduledTime").alias("board_scheduled_time"))


def duplicate_keys(df: DataFrame, keys) -> DataFrame:
    """Keys (NULL equal to NULL) held by two or more rows, their count and whether all those rows are equal.

    Only rows whose key repeats are grouped further (a key-count pass first); those are
    counted per distinct row, then per key, so a key loaded many times costs one partial
    row per distinct version rather than a list of its copies.
    """
    key_counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1).drop("_k")
    candidates = df.join(key_counts, null_safe_equal(df, key_counts, keys), "left_semi")
    versions = candidates.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(*keys).agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_versions"))
    return per_key.select(*keys, "copies", (F.col("_versions") == 1).alias("identical"))


def request_retry_summary(requests: DataFrame) -> DataFrame:
    """Per board: days requested, attempts, failed attempts, days without a file and days fetched twice or more."""
    per_day = requests.groupBy(F.lower(F.col("airport")).alias("airport"), "direction", "target_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.coalesce(F.col("http_status") != 200, F.lit(True))).alias("failed"),
        F.count("file_path").alias("files"),
    )
    return per_day.groupBy("airport", "direction").agg(
        F.count_if(F.col("target_date").isNotNull()).alias("days"),
        F.sum("attempts").alias("attempts"),
        F.sum("failed").alias("failed_attempts"),
        F.count_if(F.col("target_date").isNotNull() & (F.col("files") == 0)).alias("days_without_file"),
        F.count_if(F.col("target_date").isNotNull() & (F.col("files") >= 2)).alias("refetched_days"),
    )


def ingestion_audit(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Every fetch attempt with its time, board and status and the number of records it produced (0 if none)."""
    per_request = records.groupBy("request_id").agg(F.count(F.lit(1)).alias("rows_ingested"))
    joined = requests.join(per_request, "request_id", "left")
    return joined.select(
        "request_id", "requested_at", F.lower(F.col("airport")).alias("airport"), "direction",
        F.col("target_date").try_cast("date").alias("target_date"), "http_status",
        F.coalesce(F.col("rows_ingested"), F.lit(0)).cast("bigint").alias("rows_ingested"),
    )


def tag_provenance(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Each record with the board airport, direction, target day and time of the fetch that produced it."""
    req = requests.select(
        F.col("request_id").alias("_rid"), F.lower(F.col("airport")).alias("board_airport"),
        F.col("direction"), F.col("target_date").try_cast("date").alias("target_date"), "requested_at")
    return records.join(req, records["request_id"] == req["_rid"], "left").drop("_rid")


def late_status_updates(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Flights whose status differs between their earliest and latest fetch.

    Two map-side aggregations: per flight and request, the smallest and largest status;
    then per flight, the (time, smallest status) minimum gives the first status, the
    (time, largest status) maximum the last, and the number of requests is the number of
    first-level groups, with no distinct-count expansion.
    """
    key = ["direction", "flight_iata", "airport_code", "flight_date"]
    rows = records.where(F.col("type").isin("departure", "arrival")).select(
        "request_id",
        F.col("type").alias("direction"),
        F.col("flight.iataNumber").alias("flight_iata"),
        normalize_code(board_side("iataCode")).alias("airport_code"),
        F.to_date(parse_event_time(board_side("scheduledTime"))).alias("flight_date"),
        normalize_code(F.col("status")).alias("status"),
    ).dropna()
    req = requests.select(F.col("request_id").alias("_rid"), "requested_at")
    timed = rows.join(req, rows["request_id"] == req["_rid"], "inner")
    per_request = timed.groupBy(*key, "request_id", "requested_at").agg(
        F.min("status").alias("low"), F.max("status").alias("high"))
    per_flight = per_request.groupBy(*key).agg(
        F.min(F.struct("requested_at", "low")).alias("first"),
        F.max(F.struct("requested_at", "high")).alias("last"),
        F.count(F.lit(1)).alias("requests"),
    )
    return per_flight.where((F.col("requests") >= 2) & (F.col("first.low") != F.col("last.high"))).select(
        *key, F.col("first.low").alias("first_status"), F.col("last.high").alias("last_status"), "requests")


EVENT_KEY = ("direction", "flight_iata", "departure_date", "airport_code")


def survivor_order(columns=FLIGHT_EVENT_COLUMNS, latest: str = "actual_time") -> Column:
    """Sort key (smallest wins) of the flight-event survivor rule.

    Latest ``latest`` time first with NULLs last, then the remaining columns ascending in
    their listed order with NULLs last. The key holds every column, so only identical
    rows tie.
    """
    before_epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' - " + latest)
    parts = [F.col(latest).isNull().alias("k0"), before_epoch.alias("k1")]
    for i, c in enumerate(c for c in columns if c != latest):
        parts += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    return F.struct(*parts)


def dedupe_flights(events: DataFrame, key=EVENT_KEY) -> DataFrame:
    """One event per (direction, flight, departure date, airport), NULL equal to NULL, by the survivor rule.

    The minimum of the survivor key is associative and commutative, so Spark reduces
    each key map-side and the result is the same for any order or split of the input,
    which also makes re-runs and incremental merges give the same table. The key holds
    every column, so the surviving row is read from it and no second copy is shuffled.
    """
    cols, latest = list(events.columns), "actual_time"
    best = events.groupBy(*key).agg(F.min(F.struct(survivor_order(cols, latest).alias("order"), latest)).alias("_row"))
    places = {c: f"_row.order.v{i}" for i, c in enumerate(c for c in cols if c != latest)} | {latest: f"_row.{latest}"}
    return best.select(*[F.col(places[c]).alias(c) for c in cols])


def quarantine_flight_records(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw records into usable ones and rejects lacking a type, status or flight number, with a reason."""
    reason = (F.when(F.col("type").isNull(), F.lit("missing type"))
              .when(F.col("status").isNull(), F.lit("missing status"))
              .when(F.col("flight.iataNumber").isNull(), F.lit("missing flight number")))
    tagged = raw.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())
