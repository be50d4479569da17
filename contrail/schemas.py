"""Explicit schemas of the raw inputs.

Files are read under one declared schema rather than inferred one by one, so that a
drifting file cannot misalign columns and no inference pass is spent on the data.
Field names are spelt exactly as the flight service sends them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()

DEPARTURE_SIDE = T.StructType([
    T.StructField("iataCode", S), T.StructField("icaoCode", S), T.StructField("terminal", S),
    T.StructField("gate", S), T.StructField("delay", L), T.StructField("scheduledTime", S),
    T.StructField("estimatedTime", S), T.StructField("actualTime", S),
    T.StructField("estimatedRunway", S), T.StructField("actualRunway", S),
    T.StructField("delayReason", S),
])

ARRIVAL_SIDE = T.StructType([
    T.StructField("iataCode", S), T.StructField("icaoCode", S), T.StructField("terminal", S),
    T.StructField("gate", S), T.StructField("baggage", S), T.StructField("delay", L),
    T.StructField("scheduledTime", S), T.StructField("estimatedTime", S),
    T.StructField("actualTime", S), T.StructField("estimatedRunway", S),
    T.StructField("actualRunway", S), T.StructField("delayReason", S),
])

AIRLINE = T.StructType([T.StructField("name", S), T.StructField("iataCode", S), T.StructField("icaoCode", S)])
FLIGHT = T.StructType([T.StructField("number", S), T.StructField("iataNumber", S), T.StructField("icaoNumber", S)])
CODESHARED = T.StructType([T.StructField("airline", AIRLINE), T.StructField("flight", FLIGHT)])

# One flight record as the board API sends it.
FLIGHT_RECORD = T.StructType([
    T.StructField("type", S), T.StructField("status", S),
    T.StructField("departure", DEPARTURE_SIDE), T.StructField("arrival", ARRIVAL_SIDE),
    T.StructField("airline", AIRLINE), T.StructField("flight", FLIGHT),
    T.StructField("codeshared", CODESHARED),
])

# A landed flight record with the file and request that produced it.
LANDED_FLIGHT_RECORD = T.StructType(
    [T.StructField("file_path", S), T.StructField("request_id", L)] + list(FLIGHT_RECORD.fields)
)

# Top-level keys a flight record may carry.
FLIGHT_RECORD_KEYS = tuple(f.name for f in FLIGHT_RECORD.fields)

DAILY_OBSERVATION = T.StructType([
    T.StructField("date", S), T.StructField("prcp", D), T.StructField("pres", D),
    T.StructField("tavg", D), T.StructField("tmax", D), T.StructField("tmin", D),
    T.StructField("wspd", D),
])

WEATHER_ENVELOPE = T.StructType([
    T.StructField("envelope_id", L), T.StructField("file_path", S),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("data", T.ArrayType(DAILY_OBSERVATION)),
])

HOURLY_OBSERVATION = T.StructType([
    T.StructField("obs_id", L), T.StructField("station_id", L), T.StructField("airport_code", S),
    T.StructField("observed_at", T.TimestampNTZType()), T.StructField("temperature", D),
    T.StructField("wind_speed", D), T.StructField("humidity", D),
    T.StructField("precipitation_type", S), T.StructField("precipitation_intensity", D),
    T.StructField("visibility", D), T.StructField("condition", S),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

DATE_RANGE = T.StructType([T.StructField("start_date", S), T.StructField("end_date", S)])
ROUTE = T.StructType([T.StructField("origin", S), T.StructField("destination", S)])
