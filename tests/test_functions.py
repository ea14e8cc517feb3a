"""Age formulas, bands, codes and number parsing at their boundaries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitalflow.functions import (
    age_at_observation,
    age_at_scoring,
    band_bounded,
    band_open,
    calendar_age,
    parse_decimal,
    training_gender_code,
)


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


@pytest.mark.parametrize(
    "birth, at, observed, scoring, calendar",
    [
        (dt.date(2006, 2, 5), dt.date(2024, 2, 1), 18, 18, 17),
        (dt.date(2000, 2, 29), dt.date(2001, 2, 28), 1, 1, 1),
        (dt.date(2000, 2, 29), dt.date(2004, 2, 28), 4, 4, 3),
        (dt.date(2024, 6, 1), dt.date(2024, 2, 1), -1, 0, None),
        (dt.date(2025, 2, 1), dt.date(2024, 2, 1), -2, -1, None),
    ],
)
def test_three_age_formulas(spark, birth, at, observed, scoring, calendar):
    df = spark.createDataFrame([(birth, at)], "b date, a date")
    row = df.select(
        age_at_observation(F.col("b"), F.col("a")), age_at_scoring(F.col("b"), F.col("a")), calendar_age(F.col("b"), F.col("a"))
    ).first()
    assert tuple(row) == (observed, scoring, calendar)


@pytest.mark.parametrize(
    "age, bounded, opened",
    [(-1, None, None), (None, None, None), (0, "0-17", "0-17"), (17, "0-17", "0-17"), (18, "18-34", "18-34"),
     (34, "18-34", "18-34"), (35, "35-49", "35-49"), (49, "35-49", "35-49"), (50, "50-64", "50-64"),
     (64, "50-64", "50-64"), (65, "65-79", "65-79"), (79, "65-79", "65-79"), (80, "80+", "80+"),
     (119, "80+", "80+"), (120, None, "80+"), (200, None, "80+")],
)
def test_band_edges(spark, age, bounded, opened):
    row = spark.createDataFrame([(age,)], "age int").select(band_bounded(F.col("age")), band_open(F.col("age"))).first()
    assert tuple(row) == (bounded, opened)


def test_gender_code_is_exact(spark):
    got = _one(spark, training_gender_code(F.col("g")), "g string", [("M",), ("F",), ("m",), ("f",), ("U",), (None,), (" M",)])
    assert got == [0, 1, None, None, None, None, None]


def test_decimal_parsing(spark):
    texts = ["72.0", " 88.0 ", "1.2e1", "0.0", "-3", ".5", "n/a", "NaN", "7,2", "<5.0", "pending", "", None,
             "Infinity", "1d", "0x1p3", "1e400"]
    got = _one(spark, parse_decimal(F.col("t")), "t string", [(t,) for t in texts])
    assert got == [72.0, 88.0, 12.0, 0.0, -3.0, 0.5] + [None] * 11


def test_wall_clock_and_profile_do_not_depend_on_the_session_zone(spark, small_dir):
    """Both hours at the end of summer time stay apart, and jobs give the same rows."""
    from vitalflow.functions import wall_clock_utc
    from vitalflow.plans import cohort

    zone, seen = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            times = spark.createDataFrame([("2024-11-03T05:30:00Z",), ("2024-11-03T06:30:00Z",), ("1905-03-01T00:00:00.000001Z",), (None,)], "t string")
            clock = [str(r[0]) for r in times.select(wall_clock_utc(F.col("t").cast("timestamp")).cast("string")).collect()]
            assert clock == ["2024-11-03 05:30:00", "2024-11-03 06:30:00", "1905-03-01 00:00:00.000001", "None"]
            ages = cohort.patient_age_job(spark, small_dir)
            seen.append((cohort.cohort_profile_job(spark, small_dir).collect(), sorted(map(str, ages.withColumn("latest_obs_date", F.col("latest_obs_date").cast("string")).collect()))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seen[0] == seen[1]
