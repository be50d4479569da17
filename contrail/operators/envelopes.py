"""Schema checks on lines of daily-weather files: each holds one JSON object whose ``data`` lists observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from contrail.operators.responses import MISSING_FIELD, NOT_A_RECORD, UNPARSEABLE, WRONG_TYPE, is_object, strict_json
from contrail.schemas import DAILY_OBSERVATION

NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _fits(observation: Column) -> Column:
    """An observation is null, or an object whose known members are null or of the schema's type."""
    texts = [field.name for field in DAILY_OBSERVATION if isinstance(field.dataType, StringType)]
    numbers = [field.name for field in DAILY_OBSERVATION if field.name not in texts]

    def member_fits(member: Column) -> Column:
        kind = F.schema_of_variant(member["value"])
        return ((kind == "VOID") | (member["key"].isin(texts) & (kind == "STRING"))
                | (member["key"].isin(numbers) & kind.rlike(NUMBER)) | ~member["key"].isin(*texts, *numbers))

    members = F.map_entries(F.try_variant_get(observation, "$", "map<string,variant>"))
    kind = F.schema_of_variant(observation)
    return F.coalesce(kind == "VOID", F.lit(True)) | (is_object(observation) & F.coalesce(F.forall(members, member_fits), F.lit(True)))


def check_envelopes(lines: DataFrame) -> DataFrame:
    """Non-blank ``lines`` (``file_path``, ``text``) with their observations as ``data``, or the ``reason`` for rejecting them.

    Unknown members are ignored and missing ones are NULL. One observation that does not fit
    the schema rejects its line.
    """
    parsed = lines.where(F.col("text").rlike(r"\S")).withColumn("v", strict_json(F.col("text")))
    data = F.try_variant_get("v", "$.data", "variant")
    kind = F.schema_of_variant(data)
    elements = F.try_variant_get("v", "$.data", "array<variant>")
    known = F.map_keys(F.try_variant_get("v", "$", "map<string,variant>"))
    reason = (F.when(F.col("v").isNull(), UNPARSEABLE).when(~is_object(F.col("v")), NOT_A_RECORD)
              .when(~F.array_contains(known, "data"), MISSING_FIELD)
              .when((kind != "VOID") & ~kind.startswith("ARRAY"), WRONG_TYPE)
              .when(~F.coalesce(F.forall(elements, _fits), F.lit(True)), WRONG_TYPE))
    checked = parsed.withColumn("reason", reason)
    values = F.try_variant_get("v", "$.data", f"array<{DAILY_OBSERVATION.simpleString()}>")
    return checked.select("file_path", F.when(F.col("reason").isNull(), values).alias("data"), "reason",
                          F.when(F.col("reason").isNotNull(), F.col("text")).alias("raw"))
