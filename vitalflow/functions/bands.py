"""Age bands and their one-hot indicators, as native column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalflow.spec import BAND_EDGES, BAND_LABELS


def _band(age: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    expr = None
    for low, high, label in zip(edges[:-1], edges[1:], labels):
        cond = (age >= F.lit(low)) & (age < F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def band_bounded(age: Column, edges: Sequence[float] = BAND_EDGES, labels: Sequence[str] = BAND_LABELS) -> Column:
    """Left-closed bands; null below the first edge, at or above the last, or for null."""
    return _band(age, edges, labels)


def band_open(age: Column, edges: Sequence[float] = BAND_EDGES, labels: Sequence[str] = BAND_LABELS) -> Column:
    """The same bands with no upper limit on the last one; negative or null -> null."""
    return _band(age, list(edges[:-1]) + [float("inf")], labels)


def indicator_columns(band: Column, names: Sequence[str], labels: Sequence[str] = BAND_LABELS) -> list[Column]:
    """One 0/1 int column per band label, named by ``names``; a null band gives zeros."""
    return [
        F.when(band == F.lit(label), F.lit(1)).otherwise(F.lit(0)).cast("int").alias(name)
        for name, label in zip(names, labels)
    ]
