"""Approximate statistics against exact brute force, and the delay model's held-out accuracy."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from contrail.plans import approx, events, model
from contrail.plans.conformance import conformed_events


def test_percentiles_meet_the_rank_bound(spark, sf001):
    got = {(r.origin, r.destination, r.direction): r for r in approx.approx_route_delay_percentiles(spark, sf001)
           .collect()}
    values = defaultdict(list)
    for r in events.load_flight_events(spark, sf001).where("delay_minutes IS NOT NULL").select(
            "origin", "destination", "direction", "delay_minutes").collect():
        values[(r.origin, r.destination, r.direction)].append(r.delay_minutes)
    assert set(got) == set(values)
    for key, vals in values.items():
        n = len(vals)
        assert got[key].flights == n
        for q, name in ((0.5, "p50_delay"), (0.9, "p90_delay"), (0.99, "p99_delay")):
            v = getattr(got[key], name)
            assert v in vals
            assert sum(x < v for x in vals) <= (q + 0.01) * n
            assert sum(x <= v for x in vals) >= (q - 0.01) * n


def test_distinct_counts_within_five_percent(spark, sf001):
    got = {(r.airport_code, r.month): r.distinct_flights
           for r in approx.approx_distinct_flights(spark, sf001).collect()}
    exact = defaultdict(set)
    for r in events.load_flight_events(spark, sf001).where(
            "airport_code IS NOT NULL AND flight_iata IS NOT NULL AND departure_date IS NOT NULL").collect():
        exact[(r.airport_code, r.departure_date.strftime("%Y-%m"))].add(r.flight_iata)
    assert set(got) == set(exact)
    for key, flights in exact.items():
        assert abs(got[key] - len(flights)) <= round(0.05 * len(flights))


def test_heavy_flight_numbers_cover_the_share_bound(spark, sf001):
    records = spark.read.parquet(f"{sf001}/flight_records.parquet")
    n = records.count()
    counts = Counter(r[0] for r in records.select("flight.iataNumber").collect() if r[0] is not None)
    got = {r.flight_iatanumber: r.est_rows for r in approx.approx_heavy_flight_numbers(spark, sf001).collect()}
    assert {v for v, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[v] >= 0.009 * n for v in got)
    assert all(abs(got[v] - counts[v]) <= 0.001 * n for v in got)


def test_delay_model_beats_chance_on_held_out_departures(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = model.delay_likelihood_model(spark, base)
    deps = conformed_events(spark.read.parquet(f"{base}/flight_records.parquet"),
                            spark.read.parquet(f"{base}/request_log.parquet")).where(F.col("direction") == "departure")
    labels = deps.select("flight_iata", "airport_code", "departure_date",
                         F.coalesce(F.col("delay_minutes") >= 15, F.lit(False)).cast("double").alias("label"))
    test_events = deps.where(F.col("flight_iata").rlike("[05]$"))
    assert scored.count() == test_events.count()
    assert scored.where((F.col("delay_probability") < 0) | (F.col("delay_probability") > 1)).count() == 0
    keys = ["flight_iata", "airport_code", "departure_date"]
    cond = None
    for k in keys:
        term = scored[k].eqNullSafe(labels[k])
        cond = term if cond is None else cond & term
    joined = scored.join(labels, cond, "inner").select(scored["delay_probability"], labels["label"])
    assert joined.count() == scored.count()
    if test_events.count() >= 2000:
        auc = BinaryClassificationEvaluator(rawPredictionCol="delay_probability", labelCol="label").evaluate(joined)
        assert auc >= 0.60
