"""Patient status and illness alerts against plain Python over made-up readings that come
late, repeated and in several micro-batches."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest

from vitalflow.session import new_work_dir
from vitalflow.spec import GOLD_SCHEMA
from vitalflow.streaming import patients as PT

START = dt.datetime(2024, 1, 1)


def _records() -> list[dict]:
    rng = random.Random(5)
    rows = []
    for _ in range(160):
        glucose = rng.choice([None, 80.0, 95.0, 120.0, 150.0])
        rows.append({"patient_id": rng.choice(["a", "b", "B", None]), "timestamp": rng.choice([None] + [START + dt.timedelta(hours=7 * i) for i in range(30)]),
                     "gender": rng.choice([None, 0, 1]), "glucose": glucose, "heart_rate": rng.choice([None, 60, 70]),
                     "prediction": int((glucose or 0) >= 110)})
    return rows + rows[:20]


@pytest.fixture(scope="module")
def feed(spark):
    """The records as five files, one micro-batch each."""
    rows = _records()
    folder = f"{new_work_dir(spark, 'patient-feed')}/gold"
    for i in range(5):
        part = [tuple(r.get(f.name) for f in GOLD_SCHEMA.fields) for r in rows[i::5]]
        spark.createDataFrame(part, GOLD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    usable = [r for r in rows if r["patient_id"] and r["timestamp"]]
    return folder, usable


def _stream(spark, folder):
    return spark.readStream.schema(GOLD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def _alerts(rows) -> set:
    ill: dict = {}
    for r in rows:
        key = r["patient_id"], r["timestamp"]
        ill[key] = max(ill.get(key, 0), r["prediction"])
    out = set()
    for patient, readings in groupby(sorted(ill), key=lambda key: key[0]):
        for sick, run in groupby(readings, key=lambda key: ill[key]):
            times = [t for _, t in run]
            if sick:
                out.add((patient, times[0], times[-1], len(times)))
    return out


def test_status_keeps_the_last_known_values(spark, feed):
    folder, rows = feed
    root = new_work_dir(spark, "status-test")
    PT.patient_status_stream(_stream(spark, folder), root, {"availableNow": True}).awaitTermination()
    found = {r["patient_id"]: r for r in PT.patient_status(spark, root).collect()}
    assert set(found) == {"a", "b", "B"}
    for patient, row in found.items():
        own = [r for r in rows if r["patient_id"] == patient]
        assert row["last_seen"] == max(r["timestamp"] for r in own)
        assert row["readings"] == len({r["timestamp"] for r in own})
        for name in ("gender", "glucose", "heart_rate", "prediction"):
            assert row[name] == max((r["timestamp"], r[name]) for r in own if r[name] is not None)[1]
        assert row["creatinine"] is None


def test_alerts_follow_late_readings_and_retries_repeat_none(spark, feed):
    folder, rows = feed
    root, target = new_work_dir(spark, "alert-test"), {}

    def deliver(changes, batch_id):
        target[batch_id] = changes.collect()

    PT.illness_alert_stream(_stream(spark, folder), root, deliver, {"availableNow": True}).awaitTermination()
    assert {tuple(r) for r in PT.current_alerts(spark, root).collect()} == _alerts(rows)
    # A target that applies the changes in order holds the same alerts.
    held = {}
    for batch_id in sorted(target):
        for r in sorted(target[batch_id], key=lambda r: r["change"], reverse=True):
            held.pop((r["patient_id"], r["started_at"]), None)
            if r["change"] == "raised":
                held[r["patient_id"], r["started_at"]] = tuple(r)[:4]
    assert len(target) == 5 and set(held.values()) == _alerts(rows)
    # The last batch again, as after a failure before its commit.
    last = spark.createDataFrame([(r["patient_id"], r["timestamp"], r["prediction"]) for r in rows], "patient_id string, timestamp timestamp, prediction int")
    before = sorted(target[4])
    for _ in range(2):
        PT.merge_alerts(last, root, 5, deliver)
        assert {tuple(r) for r in PT.current_alerts(spark, root).collect()} == _alerts(rows) and target[5] == []
    assert sorted(target[4]) == before
