"""CSV exports read back value for value, and the scoring plan stays map-only."""

from __future__ import annotations

from collections import Counter

import pytest

from vitalflow.plans import scoring as SC
from vitalflow.session import new_work_dir
from vitalflow.sources.csv import csv_scan, csv_sink
from vitalflow.sources.tables import read_table
from vitalflow.spec import TABLE_SCHEMAS


@pytest.mark.parametrize("name", ["observations", "patients", "conditions"])
def test_csv_round_trip_keeps_raw_text(spark, odd_dir, name):
    original = read_table(spark, odd_dir, name)
    folder = new_work_dir(spark, f"csv-{name}")
    csv_sink(original, folder)
    back = csv_scan(spark, folder, TABLE_SCHEMAS[name])

    def norm(df):
        return Counter(tuple(None if v == "" else v for v in row) for row in df.collect())

    assert norm(back) == norm(original)


def test_silver_plan_has_no_shuffle_or_python(spark, small_dir):
    plan = SC.silver_table_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


def test_csv_keeps_spaces_line_breaks_and_utc_in_any_zone(spark):
    """Made-up values with spaces, quotes and a line break, written in New York time."""
    rows = [(1, " padded "), (2, 'say "hi", twice'), (3, "two\nlines"), (4, "plain")]
    df = spark.createDataFrame(rows, "id int, text string").selectExpr("*", "timestamp_seconds(1700000000) as at")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        folder = new_work_dir(spark, "csv-zone")
        csv_sink(df, folder)
        assert "2023-11-14T22:13:20.000000Z" in spark.read.text(folder).where("value like '%plain%'").first()[0]
        assert sorted(r[:2] for r in csv_scan(spark, folder, df.schema).collect()) == rows
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_large_exports_are_cut_into_files_for_many_tasks(spark, monkeypatch):
    monkeypatch.setattr("vitalflow.sources.csv.ROWS_PER_FILE", 100)
    folder = new_work_dir(spark, "csv-files")
    rows = spark.range(0, 1000, numPartitions=1)
    csv_sink(rows, folder)
    back = csv_scan(spark, folder, rows.schema)
    assert len(back.inputFiles()) == 10 and back.distinct().count() == 1000
