"""Schema enforcement on hand-written response bodies.

All bodies below are made up for the tests, including the broken ones.
"""

from __future__ import annotations

import json

from contrail.operators.responses import classify_records, unknown_fields

GOOD = {"type": "departure", "status": "active", "flight": {"iataNumber": "xa1"}, "airline": {"iataCode": "xa"},
        "departure": {"iataCode": "lax", "scheduledTime": "2024-01-05t09:30:00.000", "delay": 15}}


def _bodies(spark, bodies):
    return spark.createDataFrame(list(enumerate(bodies)), "response_id bigint, body string")


def test_array_with_text_delay_cut_off_body_and_error_object(spark):
    text_delay = dict(GOOD, departure=dict(GOOD["departure"], delay="15 min"))
    bodies = [json.dumps([GOOD, text_delay, GOOD]), '[{"type": "departure", "sta', json.dumps({"error": "limit"})]
    valid, rejected = classify_records(_bodies(spark, bodies))
    v = valid.collect()
    r = {(x.response_id, x.record_index): x.reason for x in rejected.collect()}
    assert [(x.response_id, x.record_index) for x in sorted(v)] == [(0, 0), (0, 2)]
    assert v[0].delay == 15 and v[0].airport_code == "lax" and str(v[0].scheduled_time) == "2024-01-05 09:30:00"
    assert r == {(0, 1): "wrong type", (1, None): "unparseable", (2, 0): "missing required field"}


def test_lines_blank_bodies_and_reasons(spark):
    missing_time = dict(GOOD, departure={"iataCode": "lax"})
    wrong_case = {k if k != "flight" else "Flight": v for k, v in GOOD.items()}
    lines = "\n".join([json.dumps(GOOD), "", "   ", "<html>", "42", json.dumps(missing_time), json.dumps(wrong_case)])
    bodies = [lines, "", "  \n ", "[]", json.dumps(dict(GOOD, extra={"x": 1}))]
    valid, rejected = classify_records(_bodies(spark, bodies))
    got = {(x.response_id, x.record_index): x.reason for x in rejected.collect()}
    assert got == {(0, 1): "unparseable", (0, 2): "not a record", (0, 3): "missing required field",
                   (0, 4): "missing required field", (1, None): "empty body", (2, None): "empty body"}
    assert sorted((x.response_id, x.record_index) for x in valid.collect()) == [(0, 0), (4, 0)]
    fields = {x.field_name: (x.records, x.responses) for x in unknown_fields(_bodies(spark, bodies)).collect()}
    assert fields == {"Flight": (1, 1), "extra": (1, 1)}


def test_every_element_is_accounted_for(spark, sf0001):
    responses = spark.read.parquet(f"{sf0001}/flight_responses.parquet")
    valid, rejected = classify_records(responses)
    indexed = rejected.where("record_index IS NOT NULL")
    accounted = valid.select("response_id", "record_index").unionByName(indexed.select("response_id", "record_index"))
    counted = {r.response_id: r[1] for r in accounted.groupBy("response_id").count().collect()}
    for row in responses.collect():
        body = row.body.strip()
        if body.startswith("["):
            try:
                n = len(json.loads(body))
            except ValueError:
                continue
        else:
            n = sum(1 for line in row.body.split("\n") if line.strip())
        assert counted.get(row.response_id, 0) == n
