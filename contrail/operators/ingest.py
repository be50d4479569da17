"""Ingestion as table operators: validate requested ranges, plan and fetch board requests, land raw bodies."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from contrail.functions.dates import (END_TOO_OLD, START_TOO_OLD, bad_format_error, lookback_cutoff,
                                      parse_date_multi, within_lookback)
from contrail.operators.common import bounded_broadcast
from contrail.sources.sinks import table_exists

# Request URL template of the flight board service.
BOARD_URL_TEMPLATE = "https://flights.example.invalid/v1/{direction}s?code={airport}&date={date}"


def validate_date_ranges(ranges: DataFrame, as_of: str, years: int = 1) -> DataFrame:
    """Check each requested range against the look-back window, first failing rule wins.

    A start or end that is no date gives only an error quoting it; a start older than
    ``as_of`` minus ``years`` gives only an error; an old end keeps the valid start.
    The cutoff keeps ``as_of``'s time of day, and reversed or future ranges pass.
    """
    cutoff = lookback_cutoff(F.lit(as_of).cast("timestamp_ntz"), years)
    start = parse_date_multi(F.col("start_date"))
    end = parse_date_multi(F.col("end_date"))
    df = ranges.withColumn("_s", start).withColumn("_e", end)
    s, e = F.col("_s"), F.col("_e")
    bad = s.isNull() | e.isNull()
    start_old = ~within_lookback(s, cutoff)
    end_old = ~within_lookback(e, cutoff)
    error = (F.when(s.isNull(), bad_format_error(F.col("start_date")))
             .when(e.isNull(), bad_format_error(F.col("end_date")))
             .when(start_old, F.lit(START_TOO_OLD))
             .when(end_old, F.lit(END_TOO_OLD)))
    valid_start = F.when(~bad & ~start_old, s)
    valid_end = F.when(~bad & ~start_old & ~end_old, e)
    return df.select("start_date", "end_date", valid_start.alias("valid_start_date"),
                     valid_end.alias("valid_end_date"), error.alias("error"))


def validation_json(checked: DataFrame) -> DataFrame:
    """Each checked range's result as a JSON object holding only its present keys (ISO dates)."""
    return checked.select(F.to_json(F.struct("valid_start_date", "valid_end_date", "error")).alias("result"))


def plan_requests(checked: DataFrame, boards: DataFrame, template: str = BOARD_URL_TEMPLATE) -> DataFrame:
    """One request per board and day of the valid ranges; overlapping ranges give each day once.

    Reversed ranges give nothing. The request table is by definition every board for
    every day, so the board list (a small control table, size-checked) is broadcast and
    each task expands its own days locally with no shuffle of the days.
    """
    valid = checked.where(F.col("valid_start_date").isNotNull() & F.col("valid_end_date").isNotNull()
                          & (F.col("valid_start_date") <= F.col("valid_end_date")))
    days = valid.select(F.explode(F.sequence("valid_start_date", "valid_end_date")).alias("request_date")).distinct()
    b = bounded_broadcast(boards.select(F.lower(F.col("airport")).alias("airport"), "direction").distinct())
    planned = days.join(b, how="inner")
    url = F.lit(template)
    for name, value in (("{direction}", F.col("direction")), ("{airport}", F.col("airport")),
                        ("{date}", F.date_format("request_date", "yyyy-MM-dd"))):
        url = F.replace(url, F.lit(name), value)
    return planned.select("airport", "direction", "request_date", url.alias("url"))


def backfill_requests(boards: DataFrame, log: DataFrame, records: DataFrame,
                      template: str = BOARD_URL_TEMPLATE) -> DataFrame:
    """Boards and days within the logged span that have no landed records yet, with the reason, as new requests."""
    text = F.col("target_date")
    day = F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))
    landed = records.select("request_id").distinct().withColumn("landed", F.lit(True))
    logged = log.withColumn("request_date", day).where(F.col("request_date").isNotNull())
    span = logged.agg(F.min("request_date").alias("valid_start_date"), F.max("request_date").alias("valid_end_date"))
    known = logged.join(landed, "request_id", "left").groupBy(
        F.lower("airport").alias("airport"), "direction", "request_date").agg(
        F.count(F.lit(1)).alias("attempts"), F.count("file_path").alias("files"), F.count("landed").alias("landed"))
    reason = (F.when(F.col("attempts").isNull(), "not requested").when(F.col("files") == 0, "failed")
              .otherwise("no records"))
    open_days = plan_requests(span, boards, template).join(known, ["airport", "direction", "request_date"], "left")
    return open_days.where(F.coalesce("landed", F.lit(0)) == 0).select(
        "airport", "direction", "request_date", "url", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        reason.alias("reason"))


# Tasks among which requests are dealt.
FETCH_TASKS = 32

Transport = Callable[[str, float], tuple[int, str]]


def fetch_responses(requests: DataFrame, transport: Transport, retries: int = 3, timeout: float = 10.0,
                    backoff: float = 0.5, partitions: int = FETCH_TASKS) -> DataFrame:
    """Fetch every request's URL on the executors, with retries and time-outs; one result row per request.

    ``transport(url, timeout)`` returns ``(status, body)`` or raises. Attempts stop at
    the first status below 500 other than 429; the last status, body, error, attempts
    and request time are kept. A request that always fails still gives a row, so the
    job completes. ``partitions`` tasks fetch side by side. ``response_id`` names a fetch, so
    that its body can be landed and validated. Spark may re-run a task, so land the result
    once before using it.
    """
    schema = ("airport string, direction string, request_date date, url string, http_status int, body string, "
              "error string, attempts int, requested_at timestamp_ntz")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies, errors, attempts, times = [], [], [], [], []
            for url in batch["url"]:
                status, body, error, n = None, None, None, 0
                started = pd.Timestamp.now()
                while n < retries:
                    n += 1
                    try:
                        status, body = transport(url, timeout)
                        error = None
                        if status < 500 and status != 429:
                            break
                        error = f"http {status}"
                    except Exception as exc:  # transport failures are recorded per request, not raised
                        status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                    if n < retries:
                        time.sleep(backoff * (2 ** (n - 1)))
                statuses.append(status)
                bodies.append(body)
                errors.append(error)
                attempts.append(n)
                times.append(started)
            out = batch[["airport", "direction", "request_date", "url"]].copy()
            out["http_status"] = pd.array(statuses, dtype="Int32")
            out["body"] = bodies
            out["error"] = errors
            out["attempts"] = pd.array(attempts, dtype="Int32")
            out["requested_at"] = times
            yield out

    src = requests.select("airport", "direction", "request_date", "url").repartition(partitions)
    return src.mapInPandas(fetch, schema).withColumn("response_id", F.xxhash64("url", "requested_at"))


LANDING_PATH = r"landing/flights/([a-z]+)s/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+\.json$"


def parse_landing_path(responses: DataFrame) -> DataFrame:
    """Direction, airport and request date of each landed response, read from its file path; body unchanged."""
    path = F.col("file_path")
    return responses.select(
        "response_id",
        F.regexp_extract(path, LANDING_PATH, 1).alias("direction"),
        F.lower(F.regexp_extract(path, LANDING_PATH, 2)).alias("airport"),
        F.regexp_extract(path, LANDING_PATH, 3).try_cast("date").alias("request_date"),
        "body",
    )


# Folder of responses whose path does not name a direction, airport or date.
UNNAMED = "none"


def land_raw(responses: DataFrame, path: str) -> None:
    """Store response bodies unchanged, in folders by direction, airport and request date.

    Stored responses are never rewritten. One whose ``response_id`` is already there is not
    landed again, so a re-run adds no copies, also after a stop. The folders have columns of
    their own, because a folder cannot tell an empty value from a missing one.
    """
    folders = {f"{name}_folder": F.coalesce(F.nullif(F.col(name).cast("string"), F.lit("")), F.lit(UNNAMED))
               for name in ("direction", "airport", "request_date")}
    fresh = responses.withColumns(folders)
    if table_exists(responses.sparkSession, path):
        schema = StructType([*responses.schema.fields, *(StructField(name, StringType()) for name in folders)])
        touched = bounded_broadcast(fresh.select(*folders).distinct())
        stored = responses.sparkSession.read.schema(schema).parquet(path).join(touched, list(folders), "left_semi")
        fresh = fresh.join(stored.select("response_id"), "response_id", "left_anti")
    fresh.hint("rebalance", *folders).write.mode("append").partitionBy(*folders).parquet(path)
