"""Conditions that occur together, and which comes first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comorbidity_paths(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """One row per ordered pair of condition codes that a patient has both of.

    A condition begins on the earliest day that names it, so repeated rows change nothing.
    ``lift`` compares the patients with both to what chance would give (1). Each patient is
    reduced to one entry per code before codes are paired; pairs are counted where they
    are made, so only one row per pair and task is shuffled.
    """
    onset = conditions.groupBy("PATIENT", "CODE").agg(F.min("START").alias("start")).join(
        patients.select("Id").distinct(), F.col("PATIENT") == F.col("Id"), "left_semi")
    entry = F.struct(F.col("CODE").alias("code"), F.col("start"))
    held = onset.groupBy("PATIENT").agg(F.collect_list(entry).alias("codes"))
    pairs = held.select("codes", F.explode("codes").alias("first")).select("first", F.explode("codes").alias("next")).where("first.code != next.code")
    days = F.when(F.col("next.start") > F.col("first.start"), F.datediff("next.start", "first.start"))
    counted = pairs.groupBy(F.col("first.code").alias("first_code"), F.col("next.code").alias("next_code")).agg(
        F.count(F.lit(1)).alias("patients_both"), F.count(days).alias("patients_in_order"), F.avg(days).alias("mean_days"))
    sizes = held.select(F.explode("codes.code").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    total = patients.count()
    return counted.join(sizes.select(F.col("code").alias("first_code"), F.col("n").alias("_first")), "first_code").join(
        sizes.select(F.col("code").alias("next_code"), F.col("n").alias("_next")), "next_code").select(
        "first_code", "next_code", "patients_both", "patients_in_order", "mean_days",
        (F.col("patients_both") * F.lit(total) / (F.col("_first").cast("double") * F.col("_next"))).alias("lift"))
