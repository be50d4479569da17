"""Range validation, request planning and fetching on hand-written inputs."""

from __future__ import annotations

import datetime as dt
import json

from contrail.operators.ingest import fetch_responses, plan_requests, validate_date_ranges, validation_json

AS_OF = "2024-10-13 12:00:00"
D = dt.date


def test_date_range_rules(spark):
    rows = [("2024-01-05", "02/06/2024"), ("1-5-2024", "2024/2/6"), ("2023-10-13", "2024-01-01"),
            ("2023-10-14", "2023-01-01"), ("2030-01-01", "2024-01-01"), ("2020-01-01", "2/30/2024"),
            ("", "2024-01-01"), (None, None), ("2024-01-05", "2024-01-05")]
    got = validate_date_ranges(spark.createDataFrame(rows, "start_date string, end_date string"), AS_OF).collect()
    assert [(r.valid_start_date, r.valid_end_date, r.error) for r in got] == [
        (D(2024, 1, 5), D(2024, 2, 6), None),
        (D(2024, 1, 5), D(2024, 2, 6), None),
        (None, None, "Start date is more than 1 year ago."),
        (D(2023, 10, 14), None, "End date is more than 1 year ago."),
        (D(2030, 1, 1), D(2024, 1, 1), None),
        (None, None, "Date '2/30/2024' does not match any recognized format."),
        (None, None, "Date '' does not match any recognized format."),
        (None, None, "Date '' does not match any recognized format."),
        (D(2024, 1, 5), D(2024, 1, 5), None),
    ]
    assert [r.start_date for r in got] == [r[0] for r in rows]


def test_validation_json_holds_only_present_keys(spark):
    rows = [("2024-01-05", "02/06/2024"), ("2023-10-14", "2023-01-01"), ("x", "2024-01-01")]
    checked = validate_date_ranges(spark.createDataFrame(rows, "start_date string, end_date string"), AS_OF)
    got = [json.loads(r.result) for r in validation_json(checked).collect()]
    assert got == [{"valid_start_date": "2024-01-05", "valid_end_date": "2024-02-06"},
                   {"valid_start_date": "2023-10-14", "error": "End date is more than 1 year ago."},
                   {"error": "Date 'x' does not match any recognized format."}]


def test_plan_requests_expands_days_once_per_board(spark):
    ranges = spark.createDataFrame([("2024-01-05", "2024-01-07"), ("2024-01-06", "2024-01-08"),
                                    ("2024-03-02", "2024-03-01"), ("bad", "2024-01-01")],
                                   "start_date string, end_date string")
    boards = spark.createDataFrame([("LAX", "arrival"), ("ORD", "departure")], "airport string, direction string")
    got = plan_requests(validate_date_ranges(ranges, AS_OF), boards).collect()
    assert len(got) == 2 * 4
    keys = {(r.airport, r.direction, r.request_date) for r in got}
    assert len(keys) == 8
    assert D(2024, 3, 1) not in {r.request_date for r in got}
    lax = [r for r in got if r.airport == "lax" and r.request_date == D(2024, 1, 5)][0]
    assert lax.url == "https://flights.example.invalid/v1/arrivals?code=lax&date=2024-01-05"


def _service():
    """A made-up in-process service: one board fails twice before answering, one never answers."""
    calls = {}

    def transport(url, timeout):
        if "code=bad" in url:
            raise ConnectionError("refused")
        if "code=flaky" in url:
            calls[url] = calls.get(url, 0) + 1
            if calls[url] <= 2:
                return 503, ""
        return 200, "[]"

    return transport


def test_fetch_retries_and_records_failures(spark):
    requests = spark.createDataFrame(
        [("flaky", "arrival", D(2024, 1, 5), "https://x.invalid/?code=flaky"),
         ("bad", "arrival", D(2024, 1, 5), "https://x.invalid/?code=bad"),
         ("ok", "departure", D(2024, 1, 5), "https://x.invalid/?code=ok")],
        "airport string, direction string, request_date date, url string")
    got = {r.airport: r for r in fetch_responses(requests, _service(), retries=3, backoff=0.0).collect()}
    assert (got["flaky"].http_status, got["flaky"].attempts, got["flaky"].body) == (200, 3, "[]")
    assert got["bad"].http_status is None and got["bad"].attempts == 3 and "refused" in got["bad"].error
    assert (got["ok"].http_status, got["ok"].attempts) == (200, 1)
