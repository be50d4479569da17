"""Star-schema jobs: flight facts, dimensions, their layer writes and curated exports.

The build jobs write their layers under a folder given by the caller (by default a
fresh folder under the shared checkpoint folder) and return the written fact read
back from storage, which both proves the write and cuts the lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.times import floor_to_hour
from contrail.functions.weather import is_adverse
from contrail.operators import flights, quality
from contrail.operators.common import join_lookup
from contrail.operators.enrich import join_hourly_weather
from contrail.operators.weather import time_dim, weather_daily, weather_hourly
from contrail.plans.conformance import FLIGHT_CONFORMANCE_BUILD_SQL
from contrail.plans.events import TIME_DIMENSION_SQL
from contrail.plans.sql_fragments import ARRIVAL_FACT_SQL, DEPARTURE_FACT_SQL, WEATHER_HOURLY_SQL
from contrail.schemas import LANDED_FLIGHT_RECORD
from contrail.session import work_dir
from contrail.sources.sinks import export_parquet, write_layer
from contrail.sources.tables import read_layer, read_table


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flight_records")


def conform_records(raw: DataFrame) -> DataFrame:
    """Align raw records to the declared record schema by field name, nested fields included."""
    empty = raw.sparkSession.createDataFrame([], LANDED_FLIGHT_RECORD)
    return empty.unionByName(raw, allowMissingColumns=True)


@dataclass
class BuildReport:
    """Outcome of a layer build: the reconciliation, the NULL profile and where tables were written."""
    reconciliation: DataFrame
    null_profile: DataFrame
    paths: dict


def _audit(landed: DataFrame, stored: DataFrame, out_dir: str, name: str, paths: dict) -> tuple[DataFrame, DataFrame]:
    """Row counts of the landed files against the stored table, and its NULL profile, as written tables.

    A mismatch is recorded in the table; it does not stop the build.
    """
    tables = {f"{name}_reconciliation": quality.reconcile_counts(quality.file_row_counts(landed), stored),
              f"{name}_null_profile": quality.null_profile(stored, quality.RAW_COLUMNS)}
    for table, df in tables.items():
        paths[table] = f"{out_dir}/audit/{table}"
        df.write.mode("overwrite").parquet(paths[table])
    return tuple(landed.sparkSession.read.parquet(paths[table]) for table in tables)


def build_arrival_star(raw: DataFrame, out_dir: str, fmt: str = "parquet", fact_files: int | None = None) -> BuildReport:
    """Arrival records to conformance table, arrival fact, three dimensions and curated exports.

    ``raw`` holds records of every landed file; the arrival folder's records are the
    conformance table, the facts and dimensions follow their own record filters. The exported
    fact has ``fact_files`` files, or as many as Spark makes of its size; each dimension is one.
    """
    merged = conform_records(raw)
    arrivals = merged.where(F.col("file_path").startswith("raw/flights/arrivals/"))
    paths = {name: f"{out_dir}/{layer}/{name}" for layer, name in (
        ("conformance", "arrivals"), ("standardized", "arrival_fact"), ("standardized", "airline_dim"),
        ("standardized", "airport_dim"), ("standardized", "flight_dim"))}
    write_layer(arrivals, paths["arrivals"], fmt)
    recon, profile = _audit(arrivals, read_layer(raw.sparkSession, paths["arrivals"], fmt), out_dir, "arrivals", paths)
    tables = {
        "arrival_fact": flights.arrival_fact(merged),
        "airline_dim": flights.airline_dim(merged),
        "airport_dim": flights.airport_dim(merged),
        "flight_dim": flights.flight_dim(merged),
    }
    spark = raw.sparkSession
    for name, df in tables.items():
        write_layer(df, paths[name], fmt)
        curated = f"{out_dir}/curated/{name}"
        stored = read_layer(spark, paths[name], fmt)
        export_parquet(stored, curated, files=fact_files if name == "arrival_fact" else 1)
        paths[f"curated_{name}"] = curated
    return BuildReport(recon, profile, paths)


def build_departure_fact(raw: DataFrame, out_dir: str, fmt: str = "parquet", fact_files: int | None = None) -> BuildReport:
    """Departure records to conformance table, departure fact and its curated export."""
    merged = conform_records(raw)
    departures = merged.where(F.col("file_path").startswith("raw/flights/departures/"))
    paths = {"departures": f"{out_dir}/conformance/departures",
             "departure_fact": f"{out_dir}/standardized/departure_fact"}
    write_layer(departures, paths["departures"], fmt)
    recon, profile = _audit(departures, read_layer(raw.sparkSession, paths["departures"], fmt), out_dir, "departures", paths)
    write_layer(flights.departure_fact(merged), paths["departure_fact"], fmt)
    paths["curated_departure_fact"] = f"{out_dir}/curated/departure_fact"
    stored = read_layer(raw.sparkSession, paths["departure_fact"], fmt)
    export_parquet(stored, paths["curated_departure_fact"], files=fact_files)
    return BuildReport(recon, profile, paths)


def arrival_star_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the arrival star into a fresh folder and return the written arrival fact."""
    report = build_arrival_star(_records(spark, base_dir), work_dir(spark, "arrival_star"))
    return spark.read.parquet(report.paths["arrival_fact"])


ARRIVAL_STAR_BUILD_SQL = ARRIVAL_FACT_SQL


def departure_fact_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the departure fact into a fresh folder and return the written fact."""
    report = build_departure_fact(_records(spark, base_dir), work_dir(spark, "departure_fact"))
    return spark.read.parquet(report.paths["departure_fact"])


DEPARTURE_FACT_BUILD_SQL = DEPARTURE_FACT_SQL


def airline_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct airline codes and names seen in the raw flight records."""
    return flights.airline_dim(_records(spark, base_dir))


AIRLINE_DIMENSION_SQL = """
SELECT DISTINCT airline.iataCode AS airline_iatacode, airline.icaoCode AS airline_icaocode,
       airline."name" AS airline_name
FROM flight_records
"""


def airport_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct complete arrival-airport descriptions."""
    return flights.airport_dim(_records(spark, base_dir))


AIRPORT_DIMENSION_SQL = """
SELECT DISTINCT arrival.iataCode AS arrival_airport_iatacode, arrival.icaoCode AS arrival_airport_icaocode,
       arrival.estimatedRunway AS arrival_runway, arrival.gate AS arrival_gate, arrival.terminal AS arrival_terminal
FROM flight_records
WHERE type = 'arrival' AND arrival.iataCode IS NOT NULL AND arrival.icaoCode IS NOT NULL
  AND arrival.estimatedRunway IS NOT NULL AND arrival.gate IS NOT NULL AND arrival.terminal IS NOT NULL
"""


def flight_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct complete operating-flight identifiers with their airline."""
    return flights.flight_dim(_records(spark, base_dir))


FLIGHT_DIMENSION_SQL = """
SELECT DISTINCT codeshared.flight.iataNumber AS flight_iatanumber, codeshared.flight.icaoNumber AS flight_icaonumber,
       codeshared.flight.number AS flight_number, codeshared.airline.iataCode AS airline_iatacode
FROM flight_records
WHERE type = 'arrival' AND codeshared.flight.iataNumber IS NOT NULL AND codeshared.flight.icaoNumber IS NOT NULL
  AND codeshared.flight.number IS NOT NULL AND codeshared.airline.iataCode IS NOT NULL
"""


def fact_dimension_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    """The arrival fact resolved against airline, airport and flight dimensions."""
    raw = _records(spark, base_dir)
    return flights.join_dimensions(flights.arrival_fact(raw), flights.airline_dim(raw), flights.airport_dim(raw),
                                   flights.flight_dim(raw))


FACT_DIMENSION_RESOLVE_SQL = f"""
WITH fact AS ({ARRIVAL_FACT_SQL}),
al AS (SELECT airline.iataCode AS k, min(airline."name") AS v FROM flight_records GROUP BY 1),
ap AS ({AIRPORT_DIMENSION_SQL}),
apk AS (SELECT arrival_airport_iatacode AS k, min(arrival_airport_icaocode) AS v FROM ap GROUP BY 1),
fl AS ({FLIGHT_DIMENSION_SQL}),
flk AS (SELECT flight_iatanumber AS k, min(flight_icaonumber) AS v FROM fl GROUP BY 1)
SELECT fact.flight_iatanumber, fact.codeshared_flight_iatanumber, fact.arrivalairport_iatacode,
       fact.arrival_scheduledtime, al.v AS airline_name, apk.v AS arrival_airport_icaocode,
       flk.v AS operating_flight_icaonumber
FROM fact LEFT JOIN al ON fact.codeshared_airline_iatacode = al.k
LEFT JOIN apk ON fact.arrivalairport_iatacode = apk.k
LEFT JOIN flk ON fact.codeshared_flight_iatanumber = flk.k
"""


def publish_star(events: DataFrame, hourly: DataFrame, hours: DataFrame, out_dir: str,
                 fact_files: int | None = None) -> DataFrame:
    """Publish the flight-event fact with its weather and five dimensions, replacing earlier exports.

    Returns the rows of every table and how many fact rows find their member in it; for the
    fact, how many find all five. Members are one per non-NULL key, so joins keep the fact's rows.
    """
    spark = events.sparkSession
    weather = F.coalesce("w_condition", F.lit("unknown")).alias("weather_condition")
    fact = join_hourly_weather(events, hourly).select(*events.columns, weather)
    written = {"flight_events": export_parquet(fact, f"{out_dir}/flight_events", files=fact_files)}
    fact = spark.read.schema(fact.schema).parquet(f"{out_dir}/flight_events")
    airports = fact.select(F.explode(F.array("origin", "destination")).alias("airport_code"))
    members = {
        "airline": fact.groupBy("airline_iata").agg(F.count(F.lit(1)).alias("events")),
        "flight": fact.groupBy("flight_iata").agg(F.min("flight_icao").alias("flight_icao"),
                                                  F.min("airline_iata").alias("airline_iata")),
        "airport": airports.distinct(),
        "weather": fact.select("weather_condition").distinct().withColumn("is_adverse", is_adverse("weather_condition")),
        "time": hours,
    }
    keys = {"airline": F.col("airline_iata"), "flight": F.col("flight_iata"), "airport": F.col("airport_code"),
            "weather": F.col("weather_condition"), "time": floor_to_hour("scheduled_time")}
    found = fact.select(*[key.alias(f"{name}_key") for name, key in keys.items()])
    for name, table in members.items():
        key = table.columns[0]
        path = f"{out_dir}/{name}"
        written[name] = export_parquet(table.where(F.col(key).isNotNull()), path)
        member = spark.read.schema(table.schema).parquet(path).select(F.col(key).alias("_member"), F.lit(1).alias(name))
        found = join_lookup(found, member.withColumn("_member", F.col("_member").cast("string")),
                            F.col(f"{name}_key").cast("string"), "_member", spread=("flight_key", "time_key")).drop("_member")
    every = F.lit(True)
    for name in members:
        every &= F.col(name).isNotNull()
    resolved = found.agg(F.count_if(every).alias("flight_events"), *[F.count(name).alias(name) for name in members])
    return spark.createDataFrame(written.items(), "table_name string, rows_written bigint").join(
        resolved.unpivot([], list(written), "table_name", "resolved_fact_rows"), "table_name")


def flight_star_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the star schema behind the dashboards and report how well the fact resolves in it."""
    raw = _records(spark, base_dir)
    hourly = weather_hourly(read_table(spark, base_dir, "weather_hourly"), ())
    return publish_star(quality.dedupe_flights(flights.flight_events(raw)), hourly, time_dim(raw),
                        work_dir(spark, "flight_star"))


FLIGHT_STAR_PUBLISH_SQL = f"""
WITH f AS ({FLIGHT_CONFORMANCE_BUILD_SQL}), t AS ({TIME_DIMENSION_SQL}),
w AS (SELECT DISTINCT coalesce(wh.condition, 'unknown') AS c FROM f LEFT JOIN ({WEATHER_HOURLY_SQL}) wh
      ON wh.airport_code = f.airport_code AND wh.obs_date = CAST(f.scheduled_time AS DATE)
     AND wh.obs_hour = hour(f.scheduled_time))
SELECT 'flight_events' AS table_name, count(*) AS rows_written,
       count(*) FILTER (WHERE airline_iata IS NOT NULL AND flight_iata IS NOT NULL AND airport_code IS NOT NULL
                          AND scheduled_time IS NOT NULL) AS resolved_fact_rows FROM f
UNION ALL SELECT 'airline', count(DISTINCT airline_iata), count(airline_iata) FROM f
UNION ALL SELECT 'flight', count(DISTINCT flight_iata), count(flight_iata) FROM f
UNION ALL SELECT 'airport', (SELECT count(DISTINCT a) FROM (SELECT origin AS a FROM f UNION ALL SELECT destination FROM f)),
                 count(airport_code) FROM f
UNION ALL SELECT 'weather', (SELECT count(*) FROM w), count(*) FROM f
UNION ALL SELECT 'time', (SELECT count(*) FROM t), count(scheduled_time) FROM f
"""


def curated_exports(spark: SparkSession, tables: dict, out_dir: str, files: dict[str, int | None] | None = None) -> DataFrame:
    """Export each named table as curated Parquet (replacing earlier exports); one row of rows written per table.

    Each table is one file unless ``files`` gives it another number, or None to leave it to Spark.
    """
    written = [(name, export_parquet(df, f"{out_dir}/{name}", files=(files or {}).get(name, 1)))
               for name, df in tables.items()]
    return spark.createDataFrame(written, "table_name string, rows_written bigint")


def curated_parquet_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promote the six standardized tables to curated Parquet under their own names."""
    raw = _records(spark, base_dir)
    tables = {
        "arrival_fact": flights.arrival_fact(raw),
        "departure_fact": flights.departure_fact(raw),
        "airline_dim": flights.airline_dim(raw),
        "airport_dim": flights.airport_dim(raw),
        "flight_dim": flights.flight_dim(raw),
        "weather_daily": weather_daily(read_table(spark, base_dir, "weather_daily")),
    }
    return curated_exports(spark, tables, work_dir(spark, "curated"),
                           {"arrival_fact": None, "departure_fact": None})


CURATED_PARQUET_EXPORT_SQL = f"""
SELECT 'arrival_fact' AS table_name, count(*) AS rows_written FROM ({ARRIVAL_FACT_SQL})
UNION ALL SELECT 'departure_fact', count(*) FROM ({DEPARTURE_FACT_SQL})
UNION ALL SELECT 'airline_dim', count(*) FROM ({AIRLINE_DIMENSION_SQL})
UNION ALL SELECT 'airport_dim', count(*) FROM ({AIRPORT_DIMENSION_SQL})
UNION ALL SELECT 'flight_dim', count(*) FROM ({FLIGHT_DIMENSION_SQL})
UNION ALL SELECT 'weather_daily', count(*) FROM (SELECT unnest(data) FROM weather_daily)
"""
