"""Preparation jobs: clinical tables -> labelled training table, and the audits around it.

Each ``*_job(spark, tables_dir)`` reads the tables it needs from ``tables_dir`` and returns
a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.functions import wall_clock_utc
from vitalflow.operators import cohort as C
from vitalflow.operators.comorbidity import comorbidity_paths
from vitalflow.operators.lineage import training_value_lineage
from vitalflow.operators.measures import load_measures
from vitalflow.operators.point_in_time import point_in_time_table
from vitalflow.operators.reference_ranges import healthy_readings, monthly_summaries, reference_ranges
from vitalflow.plans.settings import SNAPSHOT_AS_OF
from vitalflow.session import new_work_dir
from vitalflow.sources.tables import read_table


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def _measures(spark: SparkSession, tables_dir: str):
    return load_measures(read_table(spark, tables_dir, "measures"))


def prepare_training_table_job(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, measures=None) -> DataFrame:
    """The training table: Id, is_ill, age, gender and ten filled measures per kept patient.
    A caller that has loaded the ``measures`` passes them on."""
    patients, conditions, observations = _tables(spark, tables_dir, "patients", "conditions", "observations")
    return C.training_table(patients, conditions, observations, as_of, measures=measures or _measures(spark, tables_dir))


def strip_patient_identifiers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.strip_patient_identifiers(read_table(spark, tables_dir, "patients"))


def gender_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.gender_codes(read_table(spark, tables_dir, "patients"))


def illness_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    patients, conditions = _tables(spark, tables_dir, "patients", "conditions")
    return C.illness_labels(patients, conditions)


def condition_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.condition_counts(read_table(spark, tables_dir, "conditions"))


def numeric_observations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.numeric_observations(read_table(spark, tables_dir, "observations"))


def exam_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    observations = read_table(spark, tables_dir, "observations")
    return C.exam_pivot(C.numeric_observations(observations), _measures(spark, tables_dir))


def latest_exam_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    observations = read_table(spark, tables_dir, "observations")
    return C.latest_exam_dates(C.numeric_observations(observations))


def latest_observation_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.latest_observation_dates(read_table(spark, tables_dir, "observations"))


def latest_exam_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    patients, observations = _tables(spark, tables_dir, "patients", "observations")
    return C.latest_exams(patients, observations, _measures(spark, tables_dir))


def patient_age_job(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    patients, observations = _tables(spark, tables_dir, "patients", "observations")
    return C.patient_age(patients, C.latest_observation_dates(observations), as_of)


def unmatched_observation_patients_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    patients, observations = _tables(spark, tables_dir, "patients", "observations")
    return C.unmatched_observation_patients(observations, patients)


def pivot_cell_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    observations = read_table(spark, tables_dir, "observations")
    return C.pivot_cell_conflicts(C.numeric_observations(observations), _measures(spark, tables_dir))


def patient_history_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every patient's history of every model measure, with its trend."""
    patients, observations = _tables(spark, tables_dir, "patients", "observations")
    return C.patient_history_features(C.numeric_observations(observations), patients, _measures(spark, tables_dir))


def point_in_time_table_job(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """The training table with values from before each label alone."""
    return point_in_time_table(*_tables(spark, tables_dir, "patients", "conditions", "observations"), as_of, measures=_measures(spark, tables_dir))


def training_value_lineage_job(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Every measure of the training table with the observation it came from."""
    return training_value_lineage(*_tables(spark, tables_dir, "patients", "conditions", "observations"), as_of, measures=_measures(spark, tables_dir))


def comorbidity_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conditions that occur together, and which begins first."""
    return comorbidity_paths(*_tables(spark, tables_dir, "patients", "conditions"))


def lab_reference_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal range of every measure by gender and age, over all months on record."""
    readings = healthy_readings(*_tables(spark, tables_dir, "patients", "conditions", "observations"), _measures(spark, tables_dir))
    summaries = f"{new_work_dir(spark, 'reference-ranges')}/monthly"
    monthly_summaries(readings).write.parquet(summaries)
    return reference_ranges(spark.read.parquet(summaries))


def _cohort(spark: SparkSession, tables_dir: str, as_of, keep_unmatched: bool = False) -> DataFrame:
    patients, conditions, observations = _tables(spark, tables_dir, "patients", "conditions", "observations")
    return C.cohort_features(patients, conditions, observations, as_of, _measures(spark, tables_dir), keep_unmatched)


def valid_feature_counts_job(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Id, is_ill and the number of valid (non-null, non-zero) features before filling."""
    return _cohort(spark, tables_dir, as_of).select("Id", "is_ill", "n_valid")


def completeness_filter_job(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF,
                            min_valid: int = C.MIN_VALID_FEATURES) -> DataFrame:
    """Rows of the valid-feature counts that pass the completeness filter."""
    return valid_feature_counts_job(spark, tables_dir, as_of).where(C.completeness_predicate(min_valid))


def completeness_audit_job(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF,
                           min_valid: int = C.MIN_VALID_FEATURES) -> DataFrame:
    """One row: total patients, kept by the completeness filter, and dropped."""
    counts = valid_feature_counts_job(spark, tables_dir, as_of)
    return counts.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(C.completeness_predicate(min_valid)).alias("kept"),
    ).select("total", "kept", (F.col("total") - F.col("kept")).alias("dropped"))


def cohort_profile_job(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF,
                       min_valid: int = C.MIN_VALID_FEATURES) -> DataFrame:
    """Data-quality counts of one preparation run, in one row, from a single pass over the
    observations: those that name no patient come along as rows without an Id."""
    exam_date = wall_clock_utc(F.col("latest_exam_date"))
    flags = {
        "patients": F.lit(True),
        "no_observation": ~F.col("has_observation"),
        "no_numeric_exam": F.col("latest_exam_date").isNull(),
        "obs_after_exam": F.col("latest_exam_date").isNotNull() & (F.col("latest_obs_date") > exam_date),
        "age_below_0": F.col("age") < 0,
        "age_120_plus": F.col("age") >= 120,
        "gender_unknown": F.col("gender").isNull(),
        "ill": F.col("is_ill") == 1,
        "training_rows": C.completeness_predicate(min_valid),
    }
    unmatched = F.sum(F.when(F.col("Id").isNull(), F.col("observation_rows")))
    return _cohort(spark, tables_dir, as_of, keep_unmatched=True).agg(
        *[F.count_if(F.col("Id").isNotNull() & cond).alias(name) for name, cond in flags.items()],
        F.coalesce(unmatched, F.lit(0)).cast("long").alias("unmatched_observation_rows"))
