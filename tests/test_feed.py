"""Message decoding, silver typing, validation and the JSON round trip."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from vitalflow.operators import feed as FD
from vitalflow.plans import scoring as SC
from vitalflow.sources.feed import publish_json, read_published_text
from vitalflow.session import new_work_dir
from vitalflow.spec import LAYER_INDICATORS, SILVER_SCHEMA, WIRE_FIELDS

AS_OF_DATE = dt.date(2024, 2, 1)


def _good(**changes):
    # A made-up wire record for the test.
    record = {
        "patient_id": "0f1e2d3c-aaaa-bbbb-cccc-000000000001", "timestamp": "2024-01-02T00:29:13.022763+00:00",
        "birthday": "1965-01-25", "gender": 1, "body_mass_index": 40.2, "body_temperature": 36.7, "heart_rate": 85,
        "systolic_blood_pressure": 145, "creatinine": 2.22,
        "alanine_aminotransferase_[enzymatic_activity/volume]_in_serum_or_plasma": 22.3, "glucose": 153.2,
        "hemoglobin_[mass/volume]_in_blood": 13.3, "leukocytes_[#/volume]_in_blood_by_automated_count": 9.5,
        "oxygen_saturation_in_arterial_blood": 63,
    }
    record.update(changes)
    return json.dumps({k: v for k, v in record.items() if v is not ...})


def _messages(spark, payloads):
    rows = [(None if p is None else bytearray(p.encode("utf-8")), i) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "value binary, offset bigint")


def test_odd_messages(spark):
    payloads = [
        _good(),
        '{"patient_id": "x", "timestamp": "2024-01-0',  # truncated JSON
        "",
        None,
        _good(heart_rate=72.6, gender="abc", device_id="d-1"),
        _good(birthday="2024-02-30", glucose=...),
        _good(Gender=1, gender=...),
        _good(heart_rate="72", body_mass_index="abc"),
    ]
    silver = FD.silver_table(FD.decode_json(_messages(spark, payloads), keep=["offset"]), F.lit(AS_OF_DATE), keep=["offset"])
    rows = {r["offset"]: r for r in silver.collect()}
    assert rows[0]["heart_rate"] == 85 and rows[0]["age_group"] == "50-64" and rows[0]["age"] == 59
    for broken in (1, 2, 3):
        r = rows[broken]
        assert all(r[f] is None for f in WIRE_FIELDS)
        assert [r[c] for c in LAYER_INDICATORS] == [0] * 6
    assert rows[4]["heart_rate"] is None and rows[4]["gender"] is None
    assert rows[5]["birthday"] is None and rows[5]["age"] is None and rows[5]["age_group"] is None and rows[5]["glucose"] is None
    assert rows[6]["gender"] is None
    assert rows[7]["heart_rate"] == 72 and rows[7]["body_mass_index"] is None
    bronze = {r["offset"]: r for r in FD.decode_json(_messages(spark, payloads), keep=["offset"]).collect()}
    assert bronze[4]["heart_rate"] == "72.6"


def test_silver_has_declared_schema(spark, small_dir):
    silver = SC.silver_table_job(spark, small_dir)
    assert silver.schema.simpleString() == SILVER_SCHEMA.simpleString()


def test_validation_reasons(spark):
    rows = [(dt.date(1965, 1, 25),), (None,), (dt.date(2024, 3, 1),), (dt.date(1930, 1, 1),), (dt.date(1933, 2, 1),)]
    df = spark.createDataFrame(rows, "birthday date")
    got = [r["reject_reason"] for r in FD.validate_records(df, F.lit(AS_OF_DATE)).collect()]
    assert got == [None, "invalid_birthday", "future_birthday", "age_out_of_range", "age_out_of_range"]


def test_field_quality_counts(spark, small_dir):
    quality = {r["field"]: r for r in SC.feed_field_quality_job(spark, small_dir).collect()}
    assert list(quality) == list(WIRE_FIELDS) or sorted(quality) == sorted(WIRE_FIELDS)
    for r in quality.values():
        assert r["lost"] == r["present"] - r["typed"] >= 0
    assert quality["patient_id"]["lost"] == 0


def test_publish_round_trip(spark, small_dir):
    """Publishing silver records and decoding them again returns the same typed fields."""
    silver = SC.silver_table_job(spark, small_dir).where(F.col("patient_id").isNotNull())
    folder = new_work_dir(spark, "publish-test")
    publish_json(silver, "text", folder)
    back = FD.cast_silver(FD.decode_json(read_published_text(spark, folder)))
    fields = list(WIRE_FIELDS)
    assert sorted(back.select(fields).collect()) == sorted(silver.select(fields).collect())


def test_scoring_features_fill_defaults(spark):
    silver = spark.createDataFrame([(None, None)], "gender int, glucose double")
    for c in LAYER_INDICATORS:
        silver = silver.withColumn(c, F.lit(None).cast("int"))
    from vitalflow.spec import MEASURES

    for m in MEASURES:
        if m.feature_name not in silver.columns:
            silver = silver.withColumn(m.feature_name, F.lit(None).cast("double"))
    arr = silver.select(FD.model_feature_array(silver, F.col("gender")).alias("f")).first()["f"]
    assert arr == [0.0] * 7 + [m.default_value for m in MEASURES]


import os

import pytest

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "vitalflow", "plans", "sql")


def test_conform_schema_from_json(spark):
    schema_json = '{"type": "struct", "fields": [{"name": "a", "type": "integer", "nullable": true, "metadata": {}}, ' \
                  '{"name": "b", "type": "double", "nullable": true, "metadata": {}}]}'
    df = spark.createDataFrame([("7", "x", "extra")], "a string, c string, d string")
    row = FD.conform_schema(df, schema_json).first()
    assert tuple(row) == (7, None) and row.__fields__ == ["a", "b"]
