"""Flight facts and dimensions built from raw board records.

Every builder is a single projection (plus a filter) over one scan of the raw
records, so Catalyst prunes the nested columns it does not read and pushes the
``type``/``status`` filters into the Parquet reader. Nothing here shuffles except
the ``distinct`` of the dimensions, which aggregates map-side first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.times import normalize_airport, normalize_code, parse_event_time
from contrail.operators.common import join_lookup

# Board statuses that make a record a completed movement of its direction.
DEPARTURE_STATUS = "active"
ARRIVAL_STATUS = "landed"


def flatten(df: DataFrame, mapping) -> DataFrame:
    """Select nested fields under flat names: ``mapping`` is (name, dotted path or Column) pairs, in order."""
    items = mapping.items() if isinstance(mapping, dict) else mapping
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(name) for name, src in items])


def filter_status(df: DataFrame, direction: str, statuses) -> DataFrame:
    """Records of one board direction whose status is one of ``statuses`` (exact text)."""
    return df.where((F.col("type") == direction) & F.col("status").isin(*statuses))


def filter_airport(fact: DataFrame, column: str, codes) -> DataFrame:
    """Fact rows whose airport column is one of ``codes``, compared as stored (case matters)."""
    return fact.where(F.col(column).isin(*codes))


def tag_direction(df: DataFrame, direction: str, drop=()) -> DataFrame:
    """Drop scratch columns and add the constant ``type`` column naming the direction."""
    return df.drop(*drop).withColumn("type", F.lit(direction))


def _board_filter(direction: str, status: str) -> Column:
    return (F.col("type") == direction) & (F.col("status") == status)


# Fact columns in order: (output name, source field, how it is read).
ARRIVAL_FACT_FIELDS = (
    ("codeshared_airline_iatacode", "codeshared.airline.iataCode", "text"),
    ("codeshared_flight_iatanumber", "codeshared.flight.iataNumber", "text"),
    ("flight_iatanumber", "flight.iataNumber", "text"),
    ("arrival_actualtime", "arrival.actualTime", "time"),
    ("arrival_estimatedtime", "arrival.estimatedTime", "time"),
    ("arrival_gate", "arrival.gate", "text"),
    ("arrivalairport_iatacode", "arrival.iataCode", "text"),
    ("arrival_estimatedrunway", "arrival.estimatedRunway", "text"),
    ("arrival_actualrunway", "arrival.actualRunway", "text"),
    ("arrival_delay", "arrival.delay", "minutes"),
    ("arrival_scheduledtime", "arrival.scheduledTime", "time"),
)

DEPARTURE_FACT_FIELDS = (
    ("codeshared_airline_iatacode", "codeshared.airline.iataCode", "text"),
    ("codeshared_flight_iatanumber", "codeshared.flight.iataNumber", "text"),
    ("flight_iatanumber", "flight.iataNumber", "text"),
    ("departure_actualtime", "departure.actualTime", "time"),
    ("departure_estimatedtime", "departure.estimatedTime", "time"),
    ("departure_scheduledtime", "departure.scheduledTime", "time"),
    ("departure_gate", "departure.gate", "text"),
    ("departureairport_iatacode", "departure.iataCode", "text"),
    ("departure_estimatedrunway", "departure.estimatedRunway", "text"),
    ("departure_actualrunway", "departure.actualRunway", "text"),
    ("departure_delay", "departure.delay", "minutes"),
)


def _read_field(path: str, how: str) -> Column:
    if how == "time":
        return parse_event_time(F.col(path))
    if how == "minutes":
        return F.col(path).cast("bigint")
    return F.col(path)


def fact_mapping(fields) -> list:
    """(name, Column) pairs for :func:`flatten` from a fact's field list."""
    return [(name, _read_field(path, how)) for name, path, how in fields]


def arrival_fact(raw: DataFrame, status: str = ARRIVAL_STATUS) -> DataFrame:
    """Landed arrivals, one row per record (repeats kept), in the arrival fact's twelve columns."""
    landed = filter_status(raw, "arrival", [status])
    return tag_direction(flatten(landed, fact_mapping(ARRIVAL_FACT_FIELDS)), "arrival")


def departure_fact(raw: DataFrame, status: str = DEPARTURE_STATUS) -> DataFrame:
    """Active departures, one row per record (repeats kept), in the departure fact's eleven columns."""
    return flatten(filter_status(raw, "departure", [status]), fact_mapping(DEPARTURE_FACT_FIELDS))


def board_side(field: str) -> Column:
    """A field of the side named by the record's own ``type`` (departure or arrival board)."""
    return (F.when(F.col("type") == "departure", F.col(f"departure.{field}"))
            .when(F.col("type") == "arrival", F.col(f"arrival.{field}")))


FLIGHT_EVENT_COLUMNS = (
    "direction", "status", "flight_iata", "flight_icao", "airline_iata", "codeshared_flight_iatanumber",
    "origin", "destination", "airport_code", "departure_date", "scheduled_time", "estimated_time",
    "actual_time", "gate", "terminal", "runway", "delay_minutes", "delay_reason",
)


def flight_events(raw: DataFrame, keep=()) -> DataFrame:
    """One flat event fact for both boards, from a single scan of the raw records.

    Keeps active departures and landed arrivals (exact text), one row per record.
    ``airport_code`` is the board's own airport: the origin for departures and the
    destination for arrivals. Board-side fields come from the side named by ``type``.
    Columns named in ``keep`` (such as the landed file) are carried along at the end.
    """
    origin = normalize_airport(F.col("departure.iataCode"))
    destination = normalize_airport(F.col("arrival.iataCode"))
    rows = raw.where(_board_filter("departure", DEPARTURE_STATUS) | _board_filter("arrival", ARRIVAL_STATUS))
    return rows.select(
        F.col("type").alias("direction"),
        F.col("status"),
        F.col("flight.iataNumber").alias("flight_iata"),
        F.col("flight.icaoNumber").alias("flight_icao"),
        F.col("airline.iataCode").alias("airline_iata"),
        F.col("codeshared.flight.iataNumber").alias("codeshared_flight_iatanumber"),
        origin.alias("origin"),
        destination.alias("destination"),
        F.when(F.col("type") == "departure", origin).otherwise(destination).alias("airport_code"),
        F.to_date(parse_event_time(F.col("departure.scheduledTime"))).alias("departure_date"),
        parse_event_time(board_side("scheduledTime")).alias("scheduled_time"),
        parse_event_time(board_side("estimatedTime")).alias("estimated_time"),
        parse_event_time(board_side("actualTime")).alias("actual_time"),
        board_side("gate").alias("gate"),
        board_side("terminal").alias("terminal"),
        board_side("actualRunway").alias("runway"),
        board_side("delay").cast("int").alias("delay_minutes"),
        board_side("delayReason").alias("delay_reason"),
        *keep,
    )


def airline_dim(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Airline codes and names from records of any type and status; NULL members kept."""
    df = raw.select(
        F.col("airline.iataCode").alias("airline_iatacode"),
        F.col("airline.icaoCode").alias("airline_icaocode"),
        F.col("airline.name").alias("airline_name"),
    )
    return df.distinct() if distinct else df


def airport_dim(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Complete arrival-airport descriptions (codes, runway, gate, terminal) from arrival records."""
    df = raw.where(F.col("type") == "arrival").select(
        F.col("arrival.iataCode").alias("arrival_airport_iatacode"),
        F.col("arrival.icaoCode").alias("arrival_airport_icaocode"),
        F.col("arrival.estimatedRunway").alias("arrival_runway"),
        F.col("arrival.gate").alias("arrival_gate"),
        F.col("arrival.terminal").alias("arrival_terminal"),
    ).dropna()
    return df.distinct() if distinct else df


def flight_dim(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Complete operating (codeshare) flight identifiers with their airline, from arrival records."""
    df = raw.where(F.col("type") == "arrival").select(
        F.col("codeshared.flight.iataNumber").alias("flight_iatanumber"),
        F.col("codeshared.flight.icaoNumber").alias("flight_icaonumber"),
        F.col("codeshared.flight.number").alias("flight_number"),
        F.col("codeshared.airline.iataCode").alias("airline_iatacode"),
    ).dropna()
    return df.distinct() if distinct else df


def codeshare_groups(raw: DataFrame) -> DataFrame:
    """Marketing records grouped under the operating flight they name, per board and scheduled time.

    A hot operating flight is one group key per board and time, so the partial
    aggregation (``collect_set`` map-side) bounds what each task ships.
    """
    rows = raw.where(F.col("type").isin("departure", "arrival") & F.col("codeshared.flight.iataNumber").isNotNull())
    return (rows.groupBy(
        F.col("type").alias("direction"),
        F.col("codeshared.flight.iataNumber").alias("operating_flight"),
        normalize_code(board_side("iataCode")).alias("airport_code"),
        parse_event_time(board_side("scheduledTime")).alias("scheduled_time"),
    ).agg(
        F.array_sort(F.collect_set(F.col("flight.iataNumber"))).alias("marketing_flights"),
        F.count(F.lit(1)).alias("records"),
    ))


def join_dimensions(fact: DataFrame, airline: DataFrame, airport: DataFrame, flight: DataFrame) -> DataFrame:
    """Arrival fact rows with attributes from key-unique views of the dimensions, same row count.

    Each dimension is first reduced to one row per join key (the smallest attribute), so
    the left joins cannot multiply fact rows.
    """
    a = airline.groupBy(F.col("airline_iatacode").alias("_al")).agg(F.min("airline_name").alias("airline_name"))
    p = airport.groupBy(F.col("arrival_airport_iatacode").alias("_ap")).agg(
        F.min("arrival_airport_icaocode").alias("arrival_airport_icaocode"))
    f = flight.groupBy(F.col("flight_iatanumber").alias("_fl")).agg(
        F.min("flight_icaonumber").alias("operating_flight_icaonumber"))
    out = fact
    for dimension, key, name in ((a, "codeshared_airline_iatacode", "_al"), (p, "arrivalairport_iatacode", "_ap"),
                                 (f, "codeshared_flight_iatanumber", "_fl")):
        out = join_lookup(out, dimension, fact[key], name, spread=("flight_iatanumber", "arrival_gate"))
    return out.select("flight_iatanumber", "codeshared_flight_iatanumber", "arrivalairport_iatacode",
                      "arrival_scheduledtime", "airline_name", "arrival_airport_icaocode",
                      "operating_flight_icaonumber")
