"""Schema enforcement for raw flight-service response bodies.

A body starting with ``[`` is one JSON array of records; any other body holds one
JSON record per non-blank line. Bodies and records are parsed with Spark's VARIANT
functions (``try_parse_json``, ``schema_of_variant``), so malformed text never fails
the job and the JSON type of every field is checked exactly: a ``delay`` sent as
text, a record that is not an object, or a required field that is missing each give
a rejected row with its reason. Everything runs as built-in expressions; each body is
parsed once, and its records are spread out with ``posexplode``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.times import parse_event_time
from contrail.schemas import FLIGHT_RECORD, FLIGHT_RECORD_KEYS

EMPTY_BODY = "empty body"
UNPARSEABLE = "unparseable"
NOT_A_RECORD = "not a record"
WRONG_TYPE = "wrong type"
MISSING_FIELD = "missing required field"

_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def _field_checks(schema: T.StructType, prefix: str = "$"):
    """(JSON path, expected kind) for every field of the record schema, nested fields included."""
    for field in schema.fields:
        path = f"{prefix}.{field.name}"
        if isinstance(field.dataType, T.StructType):
            yield path, "object"
            yield from _field_checks(field.dataType, path)
        elif isinstance(field.dataType, T.LongType):
            yield path, "integer"
        else:
            yield path, "string"


FIELD_CHECKS = tuple(_field_checks(FLIGHT_RECORD))


def _object_kinds(schema: T.StructType, prefix: str = "$"):
    """(path of an object, {field name: expected kind}) for the record and each nested object."""
    kinds = {}
    for field in schema.fields:
        if isinstance(field.dataType, T.StructType):
            kinds[field.name] = "object"
        elif isinstance(field.dataType, T.LongType):
            kinds[field.name] = "integer"
        else:
            kinds[field.name] = "string"
    yield prefix, kinds
    for field in schema.fields:
        if isinstance(field.dataType, T.StructType):
            yield from _object_kinds(field.dataType, f"{prefix}.{field.name}")


OBJECT_KINDS = tuple(_object_kinds(FLIGHT_RECORD))


def _fits(kind: Column, json_type: Column) -> Column:
    """A member fits when it is JSON null, unknown to the schema, or of the schema's kind."""
    return (kind.isNull() | (json_type == "VOID")
            | ((kind == "string") & (json_type == "STRING"))
            | ((kind == "object") & json_type.startswith("OBJECT"))
            | ((kind == "integer") & json_type.rlike(_INTEGER_TYPES)))


def _members_fit(v: Column, path: str, kinds: dict) -> Column:
    """Every member of the object at ``path`` has its schema kind; true when there is no such object.

    The object is read once as a map of its members, so one check covers all of them.
    """
    members = F.try_variant_get(v, path, "map<string,variant>")
    expected = F.create_map(*[x for k, kind in kinds.items() for x in (F.lit(k), F.lit(kind))])
    ok = F.forall(F.map_entries(members),
                  lambda e: _fits(F.element_at(expected, e["key"]), F.schema_of_variant(e["value"])))
    return F.coalesce(ok, F.lit(True))


def _text(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def _side(v: Column, field: str, kind: str = "string") -> Column:
    t = _text(v, "$.type")
    return (F.when(t == "departure", F.try_variant_get(v, f"$.departure.{field}", kind))
            .when(t == "arrival", F.try_variant_get(v, f"$.arrival.{field}", kind)))


def is_object(v: Column) -> Column:
    """True when a parsed JSON value is an object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def rejection_reason(v: Column) -> Column:
    """Why a parsed record is invalid (NULL when it is valid); ``v`` is NULL for text that is not JSON."""
    types_ok = None
    for path, kinds in OBJECT_KINDS:
        ok = _members_fit(v, path, kinds)
        types_ok = ok if types_ok is None else types_ok & ok
    required = (_text(v, "$.type").isin("arrival", "departure") & _text(v, "$.status").isNotNull()
                & _text(v, "$.flight.iataNumber").isNotNull() & _side(v, "scheduledTime").isNotNull())
    return (F.when(v.isNull(), F.lit(UNPARSEABLE))
            .when(~is_object(v), F.lit(NOT_A_RECORD))
            .when(~types_ok, F.lit(WRONG_TYPE))
            .when(~F.coalesce(required, F.lit(False)), F.lit(MISSING_FIELD)))


def strict_json(text: Column) -> Column:
    """The JSON value that a text holds; NULL unless the whole text is one value.

    The parser stops after the first value. So the text becomes the first element of an
    array whose second is a hash of the text, and both must be there.
    """
    mark = F.sha2(text, 256)
    both = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))), "$",
                             "array<variant>")
    whole = (F.size(both) == 2) & (F.try_variant_get(F.get(both, F.lit(1)), "$", "string") == mark)
    return F.when(whole, F.get(both, F.lit(0)))


def split_records(responses: DataFrame) -> DataFrame:
    """Records of each body as (response_id, record_index, raw, v), with body-level rejects among them.

    Array bodies give their elements, other bodies their non-blank lines, in one scan and
    one ``posexplode``. Parsing happens inside the generator, so the parsed value is a
    generated column: filters above it cannot be pushed down into parsing the text again.
    An empty body and an array body that does not parse give one row with a NULL index and
    a ``body_reason``. A key that an object repeats takes its last value.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.col("body")

    def entry(raw: Column, v: Column, reason: str | None = None) -> Column:
        return F.struct(raw.alias("raw"), v.alias("v"), F.lit(reason).cast("string").alias("body_reason"))

    def rejected(reason: str) -> Column:
        return F.array(entry(body, F.lit(None).cast("variant"), reason))

    elements = F.transform(F.try_variant_get(strict_json(body), "$", "array<variant>"),
                           lambda x: entry(F.to_json(x), x))
    lines = F.transform(F.filter(F.split(body, "\n"), lambda x: x.rlike(r"\S")), lambda x: entry(x, strict_json(x)))
    entries = (F.when(F.coalesce(body.rlike(r"^\s*$"), F.lit(True)), rejected(EMPTY_BODY))
               .when(body.rlike(r"^\s*\["), F.coalesce(elements, rejected(UNPARSEABLE))).otherwise(lines))
    return responses.select("response_id", F.posexplode(entries).alias("place", "r")).select(
        "response_id", F.when(F.col("r.body_reason").isNull(), F.col("place")).alias("record_index"), "r.*")


VALID_COLUMNS = ("response_id", "record_index", "type", "status", "flight_iatanumber", "airline_iatacode",
                 "airport_code", "scheduled_time", "delay")
REJECT_COLUMNS = ("response_id", "record_index", "reason", "raw")


def check_records(responses: DataFrame) -> DataFrame:
    """Every record and body-level reject in one table: the validated columns, ``reason`` and ``raw``.

    ``reason`` is NULL for valid records, whose validated columns are filled; rejects
    keep their raw text. Writing this one table (partitioned by validity) lets a job
    produce both the validated table and the quarantine from a single pass.
    """
    checked = split_records(responses).withColumn("reason", F.coalesce("body_reason", rejection_reason(F.col("v"))))
    v = F.col("v")
    ok = F.col("reason").isNull()
    return checked.select(
        "response_id", "record_index",
        F.when(ok, _text(v, "$.type")).alias("type"),
        F.when(ok, _text(v, "$.status")).alias("status"),
        F.when(ok, _text(v, "$.flight.iataNumber")).alias("flight_iatanumber"),
        F.when(ok, _text(v, "$.airline.iataCode")).alias("airline_iatacode"),
        F.when(ok, _side(v, "iataCode")).alias("airport_code"),
        F.when(ok, parse_event_time(_side(v, "scheduledTime"))).alias("scheduled_time"),
        F.when(ok, _side(v, "delay", "bigint")).alias("delay"),
        "reason", "raw",
    )


def valid_part(checked: DataFrame) -> DataFrame:
    """The validated records of a checked table."""
    return checked.where(F.col("reason").isNull()).select(*VALID_COLUMNS)


def rejected_part(checked: DataFrame) -> DataFrame:
    """The rejects of a checked table, with their reasons."""
    return checked.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def classify_records(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid records in the flat validated form, and every reject with its reason."""
    checked = check_records(responses)
    return valid_part(checked), rejected_part(checked)


def unknown_fields(responses: DataFrame, known=FLIGHT_RECORD_KEYS) -> DataFrame:
    """Top-level keys of parsed records that the record schema does not know (case matters)."""
    keys = split_records(responses).where(is_object(F.col("v"))).select(
        "response_id", F.explode(F.map_keys(F.try_variant_get("v", "$", "map<string,variant>"))).alias("field_name"))
    per_response = (keys.where(~F.col("field_name").isin(*known)).groupBy("field_name", "response_id")
                    .agg(F.count(F.lit(1)).alias("n")))
    return per_response.groupBy("field_name").agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("responses"))
