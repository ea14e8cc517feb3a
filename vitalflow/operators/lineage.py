"""Where the values of the training table come from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.operators import cohort as C
from vitalflow.spec import MEASURES, Measure

SOURCE = ("ENCOUNTER", "VALUE")


def training_value_lineage(patients: DataFrame, conditions: DataFrame, observations: DataFrame, as_of=None,
                           min_valid: int = C.MIN_VALID_FEATURES, measures: Sequence[Measure] = MEASURES) -> DataFrame:
    """(Id, feature_name, value, obs_seq, DATE, ENCOUNTER, source_text): every measure of
    every row of the training table, with the observation it was read from.

    The source travels with the value through the aggregate that picks it, so it is the
    very row that the value came from, and observations are read once. Where a healthy
    default was filled in, the source columns are null.
    """
    summary = C.summary_of_state(C.observation_state(observations, measures, SOURCE), measures)
    readings = [f"_m{m.measure_id}" for m in measures]
    kept = C.features_of_summary(patients, conditions, summary, as_of, measures, keep=readings).where(C.completeness_predicate(min_valid))
    traced = F.array(*[
        F.struct(F.lit(m.feature_name).alias("feature_name"), F.coalesce(F.col(f"{reading}.v"), F.lit(float(m.default_value))).alias("value"),
                 F.col(f"{reading}.s").alias("obs_seq"), F.when(F.col(reading).isNotNull(), F.col("latest_exam_date")).alias("DATE"),
                 F.col(f"{reading}.ENCOUNTER").alias("ENCOUNTER"), F.col(f"{reading}.VALUE").alias("source_text"))
        for m, reading in zip(measures, readings)])
    return kept.select("Id", F.inline(traced))
