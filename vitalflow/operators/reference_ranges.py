"""Normal ranges of the measures, from summaries kept per month."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.functions import age_at_observation, band_bounded, day_of, training_gender_code, wall_clock_utc
from vitalflow.operators import cohort as C
from vitalflow.spec import MEASURES, Measure

GROUP = ["feature_name", "gender", "age_group"]
SHARES = {"low": 0.025, "median": 0.5, "high": 0.975}
# Size of a quantile sketch: shares are off by less than 0.002 in 99 of 100 cases.
SKETCH_SIZE = 4096


def healthy_readings(patients: DataFrame, conditions: DataFrame, observations: DataFrame, measures: Sequence[Measure] = MEASURES) -> DataFrame:
    """(month, feature_name, gender, age_group, value) of every measure reading of patients
    without conditions. Rows of one exam cell are one reading, the first written; a value
    of 0 means missing. Age is that on the day of the reading."""
    healthy = patients.select("Id", "BIRTHDATE", "GENDER").join(C.condition_flags(conditions), F.col("Id") == F.col("_cond_patient"), "left_anti")
    names = F.create_map(*[F.lit(text) for m in measures for text in (m.description, m.feature_name)])
    cells = C.numeric_observations(observations).where(F.col("DATE").isNotNull() & F.col("DESCRIPTION").isin([m.description for m in measures])).groupBy(
        "PATIENT", "DATE", "DESCRIPTION").agg(F.min_by("value", "obs_seq").alias("value"), F.min("obs_seq").alias("obs_seq")).where("value != 0")
    day = day_of(wall_clock_utc(F.col("DATE")))
    return C.join_patients(cells, healthy).select(
        F.trunc(day, "month").alias("month"), names[F.col("DESCRIPTION")].alias("feature_name"), training_gender_code(F.col("GENDER")).alias("gender"),
        band_bounded(age_at_observation(F.col("BIRTHDATE"), day)).alias("age_group"), "value")


def monthly_summaries(readings: DataFrame) -> DataFrame:
    """One row per month and group: the number of readings and a sketch of their quantiles,
    some kilobytes at most. Months already summarised need not be read again."""
    return readings.groupBy("month", *GROUP).agg(F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def reference_ranges(summaries: DataFrame, first_month: dt.date | None = None, last_month: dt.date | None = None) -> DataFrame:
    """Per measure, gender and age band the number of readings and the values below which
    2.5%, 50% and 97.5% of them lie, over any span of months, from the summaries alone."""
    for edge, inside in ((first_month, F.col("month") >= F.lit(first_month)), (last_month, F.col("month") <= F.lit(last_month))):
        summaries = summaries.where(inside) if edge else summaries
    merged = summaries.groupBy(*GROUP).agg(F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select(*GROUP, "readings", *[F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in SHARES.items()])
