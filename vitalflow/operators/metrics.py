"""Evaluation of predictions against labels: confusion matrix, per-class report, accuracy
and class counts. Each metric is one aggregate pass (partial per task) over the scored rows;
the small result is reshaped with ``stack``, never collected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINARY_CLASSES = (0, 1)


def _cell(l: int, p: int) -> str:
    return f"c_{l}_{p}".replace("-", "m")


def _cell_counts(df: DataFrame, label: str, prediction: str, classes: Sequence[int]) -> DataFrame:
    y, yhat = F.col(label).cast("int"), F.col(prediction).cast("int")
    return df.agg(
        *[F.count_if((y == F.lit(l)) & (yhat == F.lit(p))).alias(_cell(l, p)) for l in classes for p in classes]
    )


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction",
                     classes: Sequence[int] = BINARY_CLASSES) -> DataFrame:
    """One row per (label, prediction) class pair, zero cells included."""
    cells = _cell_counts(df, label, prediction, classes)
    parts = ", ".join(f"{l}, {p}, {_cell(l, p)}" for l in classes for p in classes)
    return cells.selectExpr(f"stack({len(classes) ** 2}, {parts}) AS (label, prediction, count)").select(
        F.col("label").cast("int"), F.col("prediction").cast("int"), F.col("count").cast("long")
    )


def _safe_div(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction",
                          classes: Sequence[int] = BINARY_CLASSES) -> DataFrame:
    """Precision, recall, F1 and support per class, then macro and weighted means.

    For each class as the positive one, a zero denominator gives 0. Means have the
    support of all rows. Values are not rounded.
    """
    cells = _cell_counts(df, label, prediction, classes)
    exprs, per_class = [], []
    total = sum((F.col(_cell(l, p)) for l in classes for p in classes), F.lit(0))
    for c in classes:
        tp = F.col(_cell(c, c))
        predicted = sum((F.col(_cell(l, c)) for l in classes), F.lit(0))
        actual = sum((F.col(_cell(c, p)) for p in classes), F.lit(0))
        precision = _safe_div(tp, predicted)
        recall = _safe_div(tp, actual)
        f1 = _safe_div(2 * precision * recall, precision + recall)
        per_class.append((precision, recall, f1, actual))
        exprs += [precision.alias(f"p{c}"), recall.alias(f"r{c}"), f1.alias(f"f{c}"), actual.alias(f"s{c}")]
    n = len(classes)
    macro = [sum((pc[i] for pc in per_class), F.lit(0.0)) / F.lit(float(n)) for i in range(3)]
    weighted = [_safe_div(sum((pc[i] * pc[3] for pc in per_class), F.lit(0.0)), total) for i in range(3)]
    exprs += [macro[0].alias("pm"), macro[1].alias("rm"), macro[2].alias("fm"),
              weighted[0].alias("pw"), weighted[1].alias("rw"), weighted[2].alias("fw"), total.alias("st")]
    wide = cells.select(*exprs)
    rows = [f"'{c}', p{c}, r{c}, f{c}, s{c}" for c in classes]
    rows += ["'macro avg', pm, rm, fm, st", "'weighted avg', pw, rw, fw, st"]
    return wide.selectExpr(f"stack({len(rows)}, {', '.join(rows)}) AS (class, precision, recall, f1, support)").select(
        "class", F.col("precision").cast("double"), F.col("recall").cast("double"), F.col("f1").cast("double"),
        F.col("support").cast("long"))


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: the share of rows whose prediction equals the label (null with no rows), and the row count."""
    hit = (F.col(label).cast("int") == F.col(prediction).cast("int")).cast("double")
    return df.agg(F.avg(F.coalesce(hit, F.lit(0.0))).alias("accuracy"), F.count(F.lit(1)).alias("rows"))


def label_distribution(df: DataFrame, label: str, count_name: str = "rows") -> DataFrame:
    """Rows per class, largest class first, then by class value."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias(count_name)).orderBy(F.desc(count_name), F.asc(label))
