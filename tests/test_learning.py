"""Anomaly detection and online learning on made-up records."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from vitalflow.operators import anomalies
from vitalflow.spec import MEASURES
from vitalflow.streaming import online_learning

VECTOR = "array<double>"


def usual_vectors(n: int) -> list[tuple]:
    rng = random.Random(8)
    rows = [(i, [float(rng.random() < 0.5), rng.gauss(100, 10), rng.gauss(5, 1), rng.gauss(37, 0.5)]) for i in range(n)]
    return [*rows, *[(n + i, rows[0][1]) for i in range(n // 3)]]


def test_outliers_have_the_highest_scores_in_batches_and_streams(spark, tmp_path):
    odd = [(-1, [0.0, 200.0, 12.0, 20.0]), (-2, [1.0, 20.0, -3.0, 45.0]), (-3, None), (-4, [1.0, None, float("nan"), 37.0]), (None, [0.0, float("inf"), 5.0, 37.0])]
    rows = spark.createDataFrame([*usual_vectors(1500), *odd], f"id long, features {VECTOR}")
    path = anomalies.save_detector(anomalies.fit_detector(rows, ["id"]), str(tmp_path / "detector"))
    again = anomalies.fit_detector(rows.repartition(7), ["id"])
    detector = anomalies.load_detector(spark, path)
    assert detector.count() == anomalies.TREES
    assert sorted(map(str, detector.collect())) == sorted(map(str, again.collect()))
    got = {r["id"]: r["s"] for r in rows.select("id", anomalies.anomaly_score(F.col("features"), detector).alias("s")).collect()}
    usual = [s for i, s in got.items() if i is not None and i >= 0]
    assert min(got[-1], got[-2]) > max(usual) and 0 < min(usual) and max(got[-1], got[-2]) <= 1
    assert got[-3] is None and got[-4] is not None
    assert len({got[0], *(got[1500 + i] for i in range(500))}) == 1

    rows.write.parquet(str(tmp_path / "rows"))
    stream = spark.readStream.schema(rows.schema).parquet(str(tmp_path / "rows")).select("id", anomalies.anomaly_score(F.col("features"), detector).alias("s"))
    query = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start(str(tmp_path / "scored"))
    query.awaitTermination()
    assert {r["id"]: r["s"] for r in spark.read.parquet(str(tmp_path / "scored")).collect()} == got


def test_a_detector_of_no_records_is_neutral(spark):
    none = spark.createDataFrame([], f"id long, features {VECTOR}")
    row = spark.createDataFrame([(1, [1.0])], none.schema).select(anomalies.anomaly_score(F.col("features"), anomalies.fit_detector(none, ["id"]))).first()
    assert row[0] == 0.5


def labelled_rows(batch: int, high_is_ill: bool) -> list[tuple]:
    """Patients whose glucose alone decides the label, one way or the other."""
    rng, out = random.Random(batch), []
    for i in range(200):
        values = [m.default_value * rng.uniform(0.8, 1.2) for m in MEASURES]
        high = values[6] > MEASURES[6].default_value
        out.append((f"{batch}-{i}", float(high == high_is_ill), [1.0, 0.0, 0.0, 0.0, 0.0, 0.0, float(i % 2), *values]))
    return out


def test_the_online_model_follows_drift_and_learns_a_retried_batch_once(spark, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "model")
    schema = f"Id string, label double, features {VECTOR}"

    def drain() -> None:
        online_learning.learn_online(spark.readStream.schema(schema).parquet(folder), root, {"availableNow": True}).awaitTermination()

    for batch in range(8):
        rows = labelled_rows(batch, high_is_ill=batch < 2)
        if batch == 7:
            rows += [("odd", None, None), ("gaps", 1.0, [None, float("nan")])]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(folder)
        drain()
    results = online_learning.online_predictions(spark, root).collect()
    by_batch = {b: [r for r in results if r["Id"].startswith(f"{b}-")] for b in range(8)}
    assert all({r["learned_rows"] for r in rows} == {200 * b} and len(rows) == 200 for b, rows in by_batch.items())
    assert all(r["prediction"] is None for r in by_batch[0])
    right = {b: sum(r["prediction"] == r["label"] for r in rows) / 200 for b, rows in by_batch.items()}
    # A model that stays as it was after the first batches is wrong on the last ones.
    assert right[1] > 0.85 and right[2] < 0.15 and right[7] > 0.85

    # The last batch failed before it was committed: it runs again from the model before it.
    model = spark.read.parquet(f"{root}/models/batch_id=7").first()
    assert model["rows"] == 1601
    for name in ("7", ".7.crc"):
        os.remove(f"{root}/_checkpoint/commits/{name}")
    drain()
    assert spark.read.parquet(f"{root}/models/batch_id=7").first() == model
    key = lambda r: r["Id"]
    assert sorted(online_learning.online_predictions(spark, root).collect(), key=key) == sorted(results, key=key)
