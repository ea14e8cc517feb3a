"""Exact stratified split and SMOTE, against brute force on made-up rows."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalflow.operators import sampling as SM


def _labelled(spark, n_major, n_minor):
    rows = [(f"id{i:04d}", 1) for i in range(n_major)] + [(f"id{n_major + i:04d}", 0) for i in range(n_minor)]
    return spark.createDataFrame(rows, "Id string, is_ill int")


@pytest.mark.parametrize("n_major, n_minor", [(80, 20), (148, 141), (7, 3), (1, 0), (13, 13)])
def test_split_quotas_are_exact(spark, n_major, n_minor):
    df = _labelled(spark, n_major, n_minor)
    split = SM.stratified_split(df, "Id", "is_ill", 0.2, 42)
    counts = {(r["is_ill"], r["is_test"]): r["count"] for r in split.groupBy("is_ill", "is_test").count().collect()}
    n = n_major + n_minor
    total = math.ceil(n * 2 / 10) if n else 0
    tests = sum(v for (c, t), v in counts.items() if t)
    assert tests == total
    assert split.count() == n and split.select("Id").distinct().count() == n
    if (n_major, n_minor) == (80, 20):
        assert counts[(1, True)] == 16 and counts[(0, True)] == 4


def test_split_does_not_depend_on_partitioning(spark):
    df = _labelled(spark, 300, 120)
    a = SM.stratified_split(df.repartition(7), "Id", "is_ill", 0.2, 42).where("is_test").select("Id")
    b = SM.stratified_split(df.repartition(1).orderBy(F.desc("Id")), "Id", "is_ill", 0.2, 42).where("is_test").select("Id")
    assert sorted(a.collect()) == sorted(b.collect())


def test_split_sorts_only_rows_where_a_quota_ends(spark):
    """Counts decide all other rows, so the split itself deals out rows once."""
    split = SM.stratified_split(_labelled(spark, 300, 120), "Id", "is_ill", 0.2, 42)
    plan = split._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Window ") == 1 and "Aggregate" not in plan and "SortMergeJoin" not in plan


def _points(spark, seed=3):
    """Made-up training rows: 60 majority, 23 minority, with some repeated vectors."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(60):
        rows.append((f"a{i:03d}", 1.0, [float(x) for x in rng.normal(5, 2, 4).round(1)]))
    minority = [[float(x) for x in rng.normal(0, 1, 4).round(1)] for _ in range(18)]
    minority += [minority[0]] * 3 + [minority[1]] * 2
    for i, v in enumerate(minority):
        rows.append((f"b{i:03d}", 0.0, v))
    return spark.createDataFrame(rows, "Id string, label double, features array<double>"), rows


def _explained(z, X, ids, k, within_only=False):
    """True when z = x + u (y - x), 0 <= u < 1, for a row x and one of its k nearest others."""
    n = len(X)
    D = np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(2))
    for i in range(n):
        order = sorted((j for j in range(n) if j != i), key=lambda j: (D[i, j], ids[j]))
        near = order[:k] or [i]
        kth = D[i, order[min(k, len(order)) - 1]] if order else 0.0
        candidates = range(n) if within_only else near
        for j in candidates:
            if within_only and (j == i or D[i, j] > kth + 1e-9):
                continue
            diff = X[j] - X[i]
            if not np.abs(diff).any():
                if np.allclose(z, X[i]):
                    return True
                continue
            u = float(np.dot(z - X[i], diff) / np.dot(diff, diff))
            if 0 <= u < 1 and np.allclose(X[i] + u * diff, z, atol=1e-9):
                return True
    return False


@pytest.mark.parametrize("exact", [True, False])
def test_smote_balances_and_interpolates(spark, exact):
    df, rows = _points(spark)
    out = SM.smote(df, "Id", "label", "features", 5, 42, SM.NeighbourSearch(exact=exact)).cache()
    counts = {(r["label"], r["synthetic"]): r["count"] for r in out.groupBy("label", "synthetic").count().collect()}
    assert counts == {(1.0, False): 60, (0.0, False): 23, (0.0, True): 37}
    originals = sorted((r["Id"], r["label"], tuple(r["features"])) for r in out.where(~F.col("synthetic")).collect())
    assert originals == sorted((r[0], r[1], tuple(r[2])) for r in rows)
    minority = [r for r in rows if r[1] == 0.0]
    X = np.array([r[2] for r in minority])
    ids = [r[0] for r in minority]
    synthetic = [np.array(r["features"]) for r in out.where("synthetic").collect()]
    if exact:
        assert all(_explained(z, X, ids, 5) for z in synthetic)
    else:
        good = sum(_explained(z, X, ids, 5, within_only=True) for z in synthetic)
        assert good >= 0.9 * len(synthetic)


def test_smote_is_deterministic(spark):
    df, _ = _points(spark)
    a = SM.smote(df.repartition(5), "Id", "label", "features", 5, 42).where("synthetic").select("features").collect()
    b = SM.smote(df.repartition(2), "Id", "label", "features", 5, 42).where("synthetic").select("features").collect()
    assert sorted(tuple(r[0]) for r in a) == sorted(tuple(r[0]) for r in b)


def test_smote_with_a_lone_minority_row_copies_it(spark):
    rows = [("a", 1.0, [1.0, 2.0]), ("b", 1.0, [2.0, 2.0]), ("c", 1.0, [3.0, 1.0]), ("z", 0.0, [9.0, 9.0])]
    df = spark.createDataFrame(rows, "Id string, label double, features array<double>")
    out = SM.smote(df, "Id", "label", "features", 5, 42)
    synthetic = [tuple(r["features"]) for r in out.where("synthetic").collect()]
    assert synthetic == [(9.0, 9.0), (9.0, 9.0)]


def test_smote_leaves_balanced_input_alone(spark):
    rows = [("a", 1.0, [1.0]), ("b", 0.0, [2.0])]
    df = spark.createDataFrame(rows, "Id string, label double, features array<double>")
    assert SM.smote(df, "Id", "label", "features").where("synthetic").count() == 0


@pytest.mark.parametrize("exact", [True, False])
@pytest.mark.parametrize("small", [
    [[13.4, 84.7, 76.4, 25.5], [49.5, 44.9, 65.2, 78.9]],
    [[float(i), 2.0 * i, 3.0 * i, 0.0] for i in range(9)],
    [[float(i % 5), float(i // 5), 1.0, 1.0] for i in range(20)] + [[1e7, 0.0, 0.0, 0.0]],
    [[1.0, 1.0, 1.0, 1.0]],
])
def test_smote_always_balances(spark, small, exact):
    """Two rows, rows on one line, a far outlier and a single row; all made up."""
    rows = [(f"a{i}", 0.0, [float(i), 1.0, 2.0, 3.0]) for i in range(40)] + [(f"b{i}", 1.0, f) for i, f in enumerate(small)]
    train = spark.createDataFrame(rows, "Id string, label double, features array<double>")
    out = SM.smote(train, search=SM.NeighbourSearch(exact=exact))
    assert {r["label"]: r["count"] for r in out.groupBy("label").count().collect()} == {0.0: 40, 1.0: 40}


def test_approximate_search_looks_up_drawn_vectors_only(spark, monkeypatch):
    """Of 200 made-up vectors two leave a draw; they and those near them are looked up."""
    looked_up, search = [], SM._nearest_in_orders

    def counted(orders, asked, *args):
        looked_up.append(asked.count())
        return search(orders, asked, *args)

    monkeypatch.setattr(SM, "_nearest_in_orders", counted)
    rows = [(f"a{i}", 0.0, [float(i), 0.0]) for i in range(202)] + [(f"b{i}", 1.0, [float(i), i * i / 100]) for i in range(200)]
    out = SM.smote(spark.createDataFrame(rows, "Id string, label double, features array<double>"), search=SM.NeighbourSearch(exact=False))
    assert out.where("synthetic").count() == 2
    assert looked_up[0] <= 2 and max(looked_up) <= 2 + 2 * 5 * 2


def test_smote_joins_draws_without_copies_of_vectors(spark):
    """However many rows share a vector, no join multiplies the vectors; made-up rows."""
    df, _ = _points(spark)
    out = SM.smote(df, "Id", "label", "features", 5, 42)
    assert out.where("synthetic").count() == 37
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    multiplied = re.findall(r"Generate explode\((.*?)\), ", plan)
    assert multiplied and all("#" in by for by in multiplied), "rows are copied a fixed number of times"
