"""Dashboard views over the serving table. Each is one grouped aggregate with few groups,
so partial aggregation leaves a handful of rows per task before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABS_BY_AGE = ("glucose", "hemoglobin", "leukocytes", "creatinine")
LABS_BY_GENDER = ("hemoglobin", "creatinine")


def report_age_overview(serving: DataFrame) -> DataFrame:
    """Served records (not distinct patients) per age group; a null group is its own row."""
    return serving.groupBy("age_group").agg(F.count(F.lit(1)).alias("records"))


def report_labs_by_age(serving: DataFrame) -> DataFrame:
    """Sum and mean of four labs per age group (the chart names no aggregate, so both)."""
    aggs = [F.count(F.lit(1)).alias("records")]
    for lab in LABS_BY_AGE:
        aggs += [F.sum(F.col(lab).cast("double")).alias(f"{lab}_sum"), F.avg(lab).alias(f"{lab}_avg")]
    return serving.groupBy("age_group").agg(*aggs)


def report_labs_by_gender(serving: DataFrame) -> DataFrame:
    """Mean hemoglobin and creatinine per gender code (0 female, 1 male, others as given)."""
    aggs = [F.count(F.lit(1)).alias("records")] + [F.avg(lab).alias(f"{lab}_avg") for lab in LABS_BY_GENDER]
    return serving.groupBy("gender").agg(*aggs)
