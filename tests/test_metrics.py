"""Confusion matrix, classification report and accuracy on a hand-worked case."""

from __future__ import annotations

import pytest

from vitalflow.operators import metrics as MT


@pytest.fixture()
def scored(spark):
    # TN 3, FP 1, FN 2, TP 4
    rows = [(0, 0)] * 3 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 4
    return spark.createDataFrame(rows, "label int, prediction int")


def test_confusion_matrix(scored):
    got = sorted(tuple(r) for r in MT.confusion_matrix(scored).collect())
    assert got == [(0, 0, 3), (0, 1, 1), (1, 0, 2), (1, 1, 4)]


def test_zero_cells_are_kept(spark):
    df = spark.createDataFrame([(1, 1), (1, 1)], "label int, prediction int")
    got = sorted(tuple(r) for r in MT.confusion_matrix(df).collect())
    assert got == [(0, 0, 0), (0, 1, 0), (1, 0, 0), (1, 1, 2)]
    report = {r["class"]: r for r in MT.classification_report(df).collect()}
    assert report["0"]["precision"] == 0.0 and report["0"]["support"] == 0


def test_classification_report(scored):
    report = {r["class"]: r for r in MT.classification_report(scored).collect()}
    assert report["0"]["precision"] == pytest.approx(0.6)
    assert report["0"]["recall"] == pytest.approx(0.75)
    assert report["0"]["f1"] == pytest.approx(2 / 3)
    assert report["1"]["precision"] == pytest.approx(0.8)
    assert report["1"]["recall"] == pytest.approx(2 / 3)
    assert report["1"]["f1"] == pytest.approx(0.7273, abs=1e-4)
    assert report["macro avg"]["f1"] == pytest.approx(0.6970, abs=1e-4)
    assert report["weighted avg"]["f1"] == pytest.approx(0.7030, abs=1e-4)
    assert report["weighted avg"]["support"] == 10


def test_accuracy(scored, spark):
    assert tuple(MT.accuracy(scored).first()) == (pytest.approx(0.7), 10)
    empty = spark.createDataFrame([], "label int, prediction int")
    assert tuple(MT.accuracy(empty).first()) == (None, 0)
