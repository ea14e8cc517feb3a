"""The training table as it could have been known at the date of each label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.functions import age_at_observation, training_gender_code, wall_clock_utc
from vitalflow.operators import cohort as C
from vitalflow.spec import MEASURES, Measure


def label_dates(patients: DataFrame, conditions: DataFrame, as_of=None) -> DataFrame:
    """Id, BIRTHDATE, GENDER, is_ill and label_date: the day of the first condition, or
    ``as_of`` for healthy patients and for conditions without a date."""
    first = conditions.where(F.col("PATIENT").isNotNull()).groupBy("PATIENT").agg(F.min("START").alias("_first"))
    return patients.select("Id", "BIRTHDATE", "GENDER").join(first, F.col("Id") == F.col("PATIENT"), "left").select(
        "Id", "BIRTHDATE", "GENDER", F.col("PATIENT").isNotNull().cast("int").alias("is_ill"), F.coalesce("_first", C.as_of_column(as_of)).alias("label_date"))


def point_in_time_table(patients: DataFrame, conditions: DataFrame, observations: DataFrame, as_of=None,
                        min_valid: int = C.MIN_VALID_FEATURES, measures: Sequence[Measure] = MEASURES) -> DataFrame:
    """One labelled row per kept patient with each measure's last value from before the
    day of the label, so that a model never learns from what the illness did afterwards.

    This is an as-of join: each measure carries its latest earlier value forward on its
    own, from whichever exam had it. Of several values of one time the first written
    counts. Rows are reduced to exams, and exams to patients, by hash aggregates, so no task
    sorts the rows that it reads. Age is that on the label's day. Gaps are filled and incomplete ill patients
    dropped as in the training table.
    """
    labels = label_dates(patients, conditions, as_of)
    rows = C.numeric_observations(observations).where(F.col("DESCRIPTION").isin([m.description for m in measures]))
    exams = C.join_patients(C.exam_pivot(rows, measures), labels.select("Id", "label_date"), ["DATE"])
    earlier = exams.where(wall_clock_utc(F.col("DATE")) < F.col("label_date"))
    values = {m.feature_name: F.col(f"`{m.feature_name}`") for m in measures}
    last = earlier.groupBy("PATIENT").agg(*[F.max_by(value, F.when(value.isNotNull(), F.col("DATE"))).alias(name) for name, value in values.items()])
    known = labels.join(last, F.col("Id") == F.col("PATIENT"), "left").select(
        "Id", "is_ill", "label_date", age_at_observation(F.col("BIRTHDATE"), F.col("label_date")).alias("age"), training_gender_code(F.col("GENDER")).alias("gender"),
        *[F.col(f"`{m.feature_name}`") for m in measures])
    valid = C.count_valid([F.col("age"), F.col("gender"), *[F.col(f"`{m.feature_name}`") for m in measures]])
    return C.complete_and_fill(known.withColumn("n_valid", valid), min_valid, measures, keep=["label_date"])
