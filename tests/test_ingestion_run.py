"""An ingestion run from request to validated table. The service and its answers are made up for the tests."""

from __future__ import annotations

import json
import os

from contrail.plans.ingestion_run import read_attempts, read_checked, run_ingestion

RECORD = {"type": "departure", "status": "active", "flight": {"iataNumber": "xa1"},
          "departure": {"iataCode": "jfk", "scheduledTime": "2024-01-05t11:00:00.000"}}
REQUESTS = [(airport, "departure", day) for airport in ("jfk", "lax", "slow", "gone", "late") for day in ("d1", "d2")]


def made_up_service(log: str):
    """Answers by airport, and notes every call in a file of its own."""
    bodies = {"jfk": json.dumps([RECORD, {**RECORD, "delay": 1, "status": None}, 7]), "lax": ""}
    seen = {}

    def service(url, timeout):
        with open(f"{log}/{len(os.listdir(log))}-{os.getpid()}-{len(seen)}-{seen.get(url, 0)}", "w") as file:
            file.write(url)
        seen[url] = seen.get(url, 0) + 1
        airport = url.split("code=")[1].split("&")[0]
        if airport == "slow":
            raise TimeoutError("no answer")
        if airport == "gone":
            return 404, None, None
        if airport == "late" and seen[url] < 3:
            return 503, "busy", None
        return 200, bodies.get(airport, json.dumps(RECORD)), 2**60 + 1 if airport == "jfk" and "d1" in url else None

    return service


def result(rows):
    return sorted((r.airport, r.target_date, r.attempts, r.http_status, r.response_id is not None, r.valid_records,
                   r.rejected_records) for r in rows.collect())


def test_run_accounts_for_every_request_and_can_be_repeated(spark, scratch):
    log = f"{scratch}/log"
    os.mkdir(log)
    requests = spark.createDataFrame([*REQUESTS, REQUESTS[0]], "airport string, direction string, target_date string")
    start = lambda asked: run_ingestion(asked, made_up_service(log), f"{scratch}/out", "first", backoff=0.0, partitions=3)
    expected = [(a, d, *rest) for a, *rest in (("gone", 3, 404, False, 0, 0), ("jfk", 1, 200, True, 1, 2),
                                               ("late", 3, 200, True, 1, 0), ("lax", 1, 200, True, 0, 1),
                                               ("slow", 3, None, False, 0, 0)) for d in ("d1", "d2")]
    # The first run stops early: only some requests are stored.
    assert len(result(start(requests.where("airport in ('jfk', 'slow')")))) == 4
    assert result(start(requests)) == expected and len(os.listdir(log)) == 22
    assert result(start(requests)) == expected and len(os.listdir(log)) == 22
    attempts = read_attempts(spark, f"{scratch}/out", "first")
    assert attempts.count() == 22 and attempts.where("error like 'TimeoutError%'").count() == 6
    assert attempts.where(f"response_id = {2**60 + 1}").select("airport", "target_date").collect() == [("jfk", "d1")]
    assert read_checked(spark, f"{scratch}/out", "first", True).count() == 4
    reasons = sorted(r.reason for r in read_checked(spark, f"{scratch}/out", "first", False).collect())
    assert reasons == ["empty body"] * 2 + ["missing required field"] * 2 + ["not a record"] * 2


def test_run_without_requests(spark, scratch):
    none = spark.createDataFrame([], "airport string, direction string, target_date string")
    assert run_ingestion(none, lambda url, timeout: (200, "", None), scratch, "none").count() == 0
