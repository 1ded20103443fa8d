"""Parsers for the raw feeds, as Column expressions.

Both parsers return a struct per row holding the typed fields, a validity flag
and a short reason for rejects, so a job can route rejects to a side output
instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT32_MAX = 2_147_483_647

# A temperature field: an optional sign and decimal digits, nothing else.
# \A and \z anchor the whole field, so a trailing carriage return is rejected
# (plain $ would also match before a final line terminator).
INTEGER_FIELD = "\\A[+-]?[0-9]+\\z"


def fence(df: DataFrame, keep: list[str], computed: list[Column]) -> DataFrame:
    """Compute ``computed`` once per row behind an optimizer fence.

    The columns are produced by ``inline`` of a one-element array, a generator
    that yields exactly the input row. Catalyst does not push filters on a
    generator's output below it, nor merge projections across it, so an
    expensive expression is evaluated once even when later filters and
    projections use it several times.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*computed))))


def sensor_reading(line: Column) -> Column:
    """Parse a ``sensor_id,temperature[,more...]`` line.

    The first comma field is the sensor id exactly as written; the second must
    be a whole number within 32 bits; later fields are ignored. Nothing is
    trimmed or unquoted. Returns ``struct(sensor_id, temperature, valid, error)``
    with null id and temperature for a reject.
    """
    fields = F.split(line, ",", -1)
    second = F.get(fields, 1)
    as_int = second.try_cast("int")
    error = (F.when(line == "", F.lit("empty line"))
              .when(second.isNull(), F.lit("missing temperature field"))
              .when(~second.rlike(INTEGER_FIELD), F.lit("temperature is not a whole number"))
              .when(as_int.isNull(), F.lit("temperature outside 32-bit range")))
    valid = error.isNull()
    return F.struct(
        F.when(valid, F.get(fields, 0)).alias("sensor_id"),
        F.when(valid, as_int).alias("temperature"),
        valid.alias("valid"),
        error.alias("error"),
    )


def parse_sensor_lines(lines: DataFrame) -> DataFrame:
    """All lines with their parse: line_no, sensor_id, temperature, read_at,
    gateway, valid, error, plus landed_at and the raw line."""
    parsed = fence(lines, lines.columns, [sensor_reading(F.col("line")).alias("_r")])
    return parsed.select("line_no", "_r.sensor_id", "_r.temperature", "read_at", "gateway",
                         "_r.valid", "_r.error", "landed_at", "line")


def sensor_readings(lines: DataFrame) -> DataFrame:
    """Valid readings only: line_no, sensor_id, temperature, read_at, gateway."""
    return (parse_sensor_lines(lines).where("valid")
            .select("line_no", "sensor_id", "temperature", "read_at", "gateway"))


def validate_camera_messages(messages: DataFrame) -> DataFrame:
    """Every message with its validation: the raw columns plus camera_id, ts,
    pass_count, valid and reason.

    A payload is valid when it is a JSON object with a string ``camera_id``, an
    integer ``ts`` (epoch milliseconds) and an integer ``cross_count`` between 0
    and 2^31-1. Quoted numbers, numbers with a fraction or exponent, nulls,
    missing fields, negative counts, null payloads and unparsable text are
    invalid. The JSON is parsed once into a VARIANT, whose per-field type tells
    ``4`` apart from ``"4"``, ``4.0`` and ``4e0``. Anything that is not an
    object (an array, a scalar) has no fields and fails on ``camera_id``.

    Both the parsed variant and the final columns pass through :func:`fence`,
    so a later filter on ``valid`` cannot be pushed down into the parse, where
    it would inline (and repeat) every variant expression per row.
    """
    return check_camera_fields(camera_fields(messages), messages.columns)


def camera_fields(messages: DataFrame) -> DataFrame:
    """The raw columns plus the JSON type and value of each payload field, unchecked."""
    raw = messages.columns
    stage1 = fence(messages, raw, [F.expr("try_parse_json(payload)").alias("_v")])
    return stage1.select(
        *raw,
        F.col("_v").isNull().alias("_bad_json"),
        F.expr("schema_of_variant(variant_get(_v, '$.camera_id'))").alias("_cid_t"),
        F.expr("schema_of_variant(variant_get(_v, '$.ts'))").alias("_ts_t"),
        F.expr("schema_of_variant(variant_get(_v, '$.cross_count'))").alias("_cc_t"),
        F.expr("try_variant_get(_v, '$.camera_id', 'string')").alias("_cid"),
        F.expr("try_variant_get(_v, '$.ts', 'bigint')").alias("_ts"),
        F.expr("try_variant_get(_v, '$.cross_count', 'bigint')").alias("_cc"),
        F.expr("try_variant_get(_v, '$.cross_count', 'string')").alias("_cc_text"))


def check_camera_fields(fields: DataFrame, keep: list[str]) -> DataFrame:
    """Validate the fields of :func:`camera_fields`: the ``keep`` columns plus camera_id,
    ts, pass_count, valid and reason."""
    cid_t, ts_t, cc_t = F.col("_cid_t"), F.col("_ts_t"), F.col("_cc_t")
    reason = (F.when(F.col("payload").isNull(), F.lit("null payload"))
               .when(F.col("_bad_json"), F.lit("unparsable JSON"))
               .when(cid_t.isNull() | (cid_t == "VOID"), F.lit("camera_id missing or null"))
               .when(cid_t != "STRING", F.lit("camera_id is not a string"))
               .when(ts_t.isNull() | (ts_t == "VOID"), F.lit("ts missing or null"))
               .when(ts_t != "BIGINT", F.lit("ts is not an integer"))
               # Milliseconds whose microseconds overflow 64 bits cannot be a timestamp.
               .when(F.abs(F.col("_ts")) > F.lit(9_223_372_036_854_775), F.lit("ts out of range"))
               .when(cc_t.isNull() | (cc_t == "VOID"), F.lit("cross_count missing or null"))
               .when(cc_t != "BIGINT", F.lit("cross_count is not an integer"))
               .when(F.col("_cc") < 0, F.lit("cross_count is negative"))
               .when(F.col("_cc") > INT32_MAX, F.lit("cross_count beyond 32 bits")))
    checked = fields.select(*keep, "_cid", "_ts", "_cc", reason.alias("reason"))
    valid = F.col("reason").isNull()
    return fence(checked, keep, [
        F.when(valid, F.col("_cid")).alias("camera_id"),
        F.when(valid, F.timestamp_millis(F.col("_ts"))).alias("ts"),
        F.when(valid, F.col("_cc").cast("int")).alias("pass_count"),
        valid.alias("valid"),
        F.col("reason")])
