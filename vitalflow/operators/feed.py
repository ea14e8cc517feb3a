"""Message feed -> bronze -> silver, and the per-record checks and projections after it.

All steps are projections over the message table or stream: no shuffle, no state, and
the same code serves batch tables and streaming micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.functions import age_at_scoring, band_open, calendar_age, indicator_columns, parse_date, parse_timestamp
from vitalflow.spec import (
    BRONZE_SCHEMA,
    LAYER_INDICATORS,
    MEASURES,
    SERVING_SCHEMA,
    SILVER_SCHEMA,
    TYPED_FIELDS,
    WIRE_FIELDS,
    Measure,
)

MAX_AGE = 90


def decode_json(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Message bytes -> the 14 wire fields as strings (the bronze record).

    Keys match case-sensitively; unknown keys are ignored; a missing key, an explicit
    null, broken JSON, an empty or null payload give nulls. ``keep`` names message
    columns (such as partition and offset) carried in front of the fields.
    """
    record = F.from_json(F.col("value").cast("string"), BRONZE_SCHEMA, {"mode": "PERMISSIVE"})
    return messages.select(*keep, *[record.getField(f).alias(f) for f in WIRE_FIELDS])


def _typed(name: str, spark_type: str) -> Column:
    if name == "timestamp":
        return parse_timestamp(F.col(name))
    if name == "birthday":
        return parse_date(F.col(name))
    if spark_type == "string":
        return F.col(name)
    return F.col(name).try_cast(spark_type)


def cast_silver(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Bronze strings -> typed fields; a value that does not read as its type becomes null
    and the row stays (``72.6`` or ``"abc"`` in an integer field give null)."""
    return bronze.select(
        *keep, *[_typed(f.name, f.dataType.simpleString()).alias(f.name) for f in TYPED_FIELDS.fields]
    )


def add_age_bands(typed: DataFrame, as_of: Column, indicator_names: Sequence[str] = LAYER_INDICATORS) -> DataFrame:
    """Append age (days/365 truncated, at ``as_of``), the open-top age band and its indicators."""
    age = age_at_scoring(F.col("birthday"), as_of)
    with_age = typed.withColumn("age", age).withColumn("age_group", band_open(F.col("age")))
    return with_age.select("*", *indicator_columns(F.col("age_group"), indicator_names))


def conform_schema(df: DataFrame, schema, keep: Sequence[str] = ()) -> DataFrame:
    """Shape rows to a schema given as a ``StructType``, its JSON text or its dict form:
    the declared columns in order, each read as its declared type (a value that does not
    read becomes null), absent columns as nulls. ``keep`` columns stay in front."""
    import json

    from pyspark.sql.types import StructType

    if isinstance(schema, str):
        schema = StructType.fromJson(json.loads(schema))
    elif isinstance(schema, dict):
        schema = StructType.fromJson(schema)
    present = set(df.columns)
    cols = [
        (F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*keep, *cols)


def silver_table(bronze: DataFrame, as_of: Column, keep: Sequence[str] = ()) -> DataFrame:
    """Bronze -> the 22-column silver record (plus any ``keep`` columns in front)."""
    return conform_schema(add_age_bands(cast_silver(bronze, keep), as_of), SILVER_SCHEMA, keep)


def validate_records(typed: DataFrame, as_of: Column, max_age: int = MAX_AGE) -> DataFrame:
    """Append calendar_age and reject_reason (the first failing check, else null).

    Rows are flagged, not removed: an unreadable birthday, a birthday after ``as_of``,
    or a calendar age above ``max_age``.
    """
    with_age = typed.withColumn("calendar_age", calendar_age(F.col("birthday"), as_of))
    reason = (
        F.when(F.col("birthday").isNull(), F.lit("invalid_birthday"))
        .when(F.col("birthday") > as_of, F.lit("future_birthday"))
        .when(F.col("calendar_age") > F.lit(max_age), F.lit("age_out_of_range"))
    )
    return with_age.withColumn("reject_reason", reason)


def field_quality(messages: DataFrame) -> DataFrame:
    """Per wire field: values present after decoding, values kept after typing, and lost.

    One aggregate over the messages (partial per task), then a ``stack`` turns the one
    wide row into one row per field.
    """
    bronze = decode_json(messages)
    present = bronze.select(*[F.col(f).alias(f"b_{i}") for i, f in enumerate(WIRE_FIELDS)],
                            *[_typed(f.name, f.dataType.simpleString()).alias(f"t_{i}")
                              for i, f in enumerate(TYPED_FIELDS.fields)])
    counts = present.agg(
        *[F.count(F.col(f"b_{i}")).alias(f"b_{i}") for i in range(len(WIRE_FIELDS))],
        *[F.count(F.col(f"t_{i}")).alias(f"t_{i}") for i in range(len(WIRE_FIELDS))],
    )
    pairs = ", ".join(f"'{f}', b_{i}, t_{i}" for i, f in enumerate(WIRE_FIELDS))
    stacked = counts.selectExpr(f"stack({len(WIRE_FIELDS)}, {pairs}) AS (field, present, typed)")
    return stacked.select(
        "field",
        F.col("present").cast("long").alias("present"),
        F.col("typed").cast("long").alias("typed"),
        (F.col("present") - F.col("typed")).cast("long").alias("lost"),
    )


def model_feature_array(df: DataFrame, gender: Column, measures: Sequence[Measure] = MEASURES,
                        indicators: Sequence[str] = LAYER_INDICATORS) -> Column:
    """The 17-value model input in training order: six age indicators, gender, then the
    ten measures with nulls replaced by their defaults. No element is null."""
    values = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in indicators]
    values.append(F.coalesce(gender.cast("double"), F.lit(0.0)))
    values += [F.coalesce(F.col(m.feature_name).cast("double"), F.lit(float(m.default_value))) for m in measures]
    return F.array(*values)


def serving_projection(gold: DataFrame, measures: Sequence[Measure] = MEASURES) -> DataFrame:
    """The 14-column serving record: id, band, gender, measures under their short names,
    and the prediction. Timestamp, birthday, age and indicators are not kept."""
    return gold.select(
        "patient_id",
        "age_group",
        "gender",
        *[F.col(m.feature_name).alias(m.serving_alias) for m in measures],
        F.col("prediction").cast("int").alias("prediction"),
    ).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SERVING_SCHEMA.fields])
