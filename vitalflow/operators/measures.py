"""The measures table: the model's ten measures as data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.spec import FEATURE_NAMES, Measure


def load_measures(measures: DataFrame) -> tuple[Measure, ...]:
    """Read the model's measures (by feature name, ordered by measure_id) into specs.

    The feature names must be the model's ten names in order, since the layer schemas
    and the model's input order are built from them.
    """
    found = measures.where(F.col("feature_name").isin(*FEATURE_NAMES)).distinct().collect()
    # Some ten rows: a distributed sort would cost three more rounds of tasks.
    rows = sorted(found, key=lambda r: (r["measure_id"] is not None, r["measure_id"] or 0))
    specs = tuple(
        Measure(r["measure_id"], r["description"], r["feature_name"], r["serving_alias"],
                r["silver_type"], r["unit"], float(r["default_value"]))
        for r in rows
    )
    names = tuple(m.feature_name for m in specs)
    if names != FEATURE_NAMES:
        raise ValueError(f"measures table names {names} differ from the model features {FEATURE_NAMES}")
    return specs
