"""Patient histories, input drift, input importance and the choice of the forest's depth."""

from __future__ import annotations

import datetime as dt
import os
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck
from vitalflow.operators.ranks import running_sum
from vitalflow.plans import cohort as P

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "vitalflow", "plans", "sql")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_patient_history_matches_reference_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    with open(os.path.join(SQL_DIR, "patient_history_features.sql"), encoding="utf-8") as f:
        assert_same_rows(P.patient_history_features_job(spark, tables), duck(tables), f.read())


def test_running_sum_goes_on_across_ranges(spark):
    rows = spark.range(1000).select((F.col("id") % 3 == 0).cast("int").alias("g"), "id", F.lit(2).alias("n"))
    sums = {(r["g"], r["id"]): r["upto"] for r in running_sum(rows, ["g"], ["id"], "n", "upto").collect()}
    seen = {0: 0, 1: 0}
    for i in range(1000):
        g = int(i % 3 == 0)
        seen[g] += 2
        assert sums[g, i] == seen[g]


def _drift(training: np.ndarray, live: np.ndarray) -> float:
    at = np.concatenate([training, live])
    return max(abs((training <= x).mean() - (live <= x).mean()) for x in at)


@pytest.fixture(scope="module")
def by_glucose(spark):
    """Made-up rows whose label follows glucose alone; most other inputs never change."""
    rows = []
    for i in range(120):
        glucose = 70.0 + i
        features = [0.0] * 5 + [1.0, float(i % 2), 22.0, 36.6, 80.0, 120.0, 1.0, 30.0, glucose, 14.0, 7.0, 98.0]
        rows.append((f"r{i:03d}", float(glucose >= 150), features))
    return spark.createDataFrame(rows, "Id string, label double, features array<double>")
