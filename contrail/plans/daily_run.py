"""One end-to-end run: landed raw files to the conformance tables, the enriched fact and the published reports.

Every step reads what the previous step wrote, so each stage's lineage is cut at a
table in shared storage and a lost executor only repeats the stage it was part of.
All outputs are replaced on a re-run, so running twice gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import enrich, reports
from contrail.operators.weather import weather_hourly
from contrail.plans.conformance import build_flight_conformance, read_conformance
from contrail.sources.sinks import replace_partitioned, write_layer
from contrail.sources.tables import read_landed_records

REPORTS = ("top_weather_departure_delays", "top_weather_arrival_delays", "route_delay_stats", "weather_breakdown",
           "delay_weather_matrix", "delay_kpis")


def _reports(events: DataFrame, fact: DataFrame) -> dict:
    return {
        "top_weather_departure_delays": reports.top_weather_delays(fact, "departure"),
        "top_weather_arrival_delays": reports.top_weather_delays(fact, "arrival"),
        "route_delay_stats": reports.route_delay_stats(events),
        "weather_breakdown": reports.weather_breakdown(fact),
        "delay_weather_matrix": reports.delay_weather_matrix(fact),
        "delay_kpis": reports.delay_kpis(fact),
    }


def run_end_to_end(spark: SparkSession, flight_landing: str, observations: DataFrame, requests: DataFrame,
                   out_dir: str, multiline: bool = False) -> dict:
    """Run the whole flow over landed flight JSON files and weather observations; returns the output paths.

    Flight events come from the de-duplicated conformance table, so a record landed
    twice or fetched again later counts once, with its best-known state.
    """
    paths = {"weather_hourly": f"{out_dir}/standardized/weather_hourly",
             "enriched_fact": f"{out_dir}/standardized/enriched_fact"}
    records = read_landed_records(spark, flight_landing, multiline)
    paths.update({f"conformance_{k}": v for k, v in
                  build_flight_conformance(records, requests, f"{out_dir}/conformance").items()})
    replace_partitioned(weather_hourly(observations), paths["weather_hourly"], ["airport_code", "obs_date"])
    events = read_conformance(spark, paths["conformance_table"])
    hourly = spark.read.parquet(paths["weather_hourly"])
    write_layer(enrich.enriched_fact(events, hourly), paths["enriched_fact"])
    fact = spark.read.parquet(paths["enriched_fact"])
    for name, df in _reports(events, fact).items():
        paths[name] = f"{out_dir}/reports/{name}"
        write_layer(df, paths[name])
    return paths
