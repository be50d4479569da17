"""Every attempt to fetch a board as a row of its own, with the answer it got."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.ingest import BOARD_URL_TEMPLATE, FETCH_TASKS

REQUEST_COLUMNS = ("airport", "direction", "target_date")
ATTEMPT_SCHEMA = ("airport string, direction string, target_date string, attempt int, requested_at timestamp_ntz, "
                  "http_status int, error string, response_id bigint, body string")

# Status, body and the service's own number for an answer; the last two may be missing.
Service = Callable[[str, float], tuple[int, str | None, int | None]]


def fetch_attempts(requests: DataFrame, service: Service, most: int = 3, timeout: float = 10.0, backoff: float = 0.5,
                   template: str = BOARD_URL_TEMPLATE, partitions: int = FETCH_TASKS) -> DataFrame:
    """Ask for every board and day until the answer has status 200, at most ``most`` times.

    ``requests`` has ``airport``, ``direction`` and ``target_date`` (text). ``service(url,
    timeout)`` runs on the executors; what it raises is logged as the attempt's ``error``. An
    answer without a number gets one made from the request and its time. Store the result
    before using it, because Spark may run a task and its requests again.
    """
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for airport, direction, target_date in batch.itertuples(index=False):
                url = template.format(airport=airport, direction=direction, date=target_date)
                for attempt in range(1, most + 1):
                    started, error = pd.Timestamp.now(), None
                    try:
                        status, body, number = service(url, timeout)
                    except Exception as exc:  # a failed request is logged and does not stop the others
                        status, body, number, error = None, None, None, f"{type(exc).__name__}: {exc}"
                    rows.append((airport, direction, target_date, attempt, started, status, error, number, body))
                    if status == 200:
                        break
                    if attempt < most:
                        time.sleep(backoff * 2 ** (attempt - 1))
            found = pd.DataFrame(rows, columns=[column.split()[0] for column in ATTEMPT_SCHEMA.split(", ")], dtype=object)
            yield found.astype({"http_status": "Int32", "response_id": "Int64", "attempt": "int32",
                                "requested_at": "datetime64[us]"})

    dealt = requests.select(*REQUEST_COLUMNS).repartition(partitions)
    made_up = F.xxhash64(*REQUEST_COLUMNS, "attempt", "requested_at")
    return dealt.mapInPandas(fetch, ATTEMPT_SCHEMA).withColumn(
        "response_id", F.when(F.col("http_status").isNotNull(), F.coalesce("response_id", made_up)))


def account_for_requests(attempts: DataFrame, checked: DataFrame) -> DataFrame:
    """One row per request: its attempts, last status, answer, and how many of its records are valid or rejected.

    ``checked`` holds the records of the answers with status 200, rejects with a ``reason``.
    """
    answered = F.col("http_status") == 200
    requests = attempts.groupBy(*REQUEST_COLUMNS).agg(
        F.max("attempt").alias("attempts"), F.max_by("http_status", "attempt").alias("http_status"),
        F.max(F.when(answered, F.col("response_id"))).alias("response_id"))
    counts = checked.groupBy("response_id").agg(F.count_if(F.col("reason").isNull()).alias("valid_records"),
                                                F.count("reason").alias("rejected_records"))
    return requests.join(counts, "response_id", "left").select(
        *REQUEST_COLUMNS, "attempts", "http_status", "response_id",
        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("valid_records", "rejected_records")])
