"""Preparation job: reference SQL over the real and odd tables, and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from vitalflow.operators import cohort as C
from vitalflow.plans import cohort as P
from vitalflow.plans import training as TR
from vitalflow.spec import CONDITIONS_SCHEMA, OBSERVATIONS_SCHEMA, PATIENTS_SCHEMA

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "vitalflow", "plans", "sql")

JOBS = {
    "training_table": P.prepare_training_table_job,
    "numeric_observations": P.numeric_observations_job,
    "strip_patient_identifiers": P.strip_patient_identifiers_job,
    "gender_codes": P.gender_codes_job,
    "illness_labels": P.illness_labels_job,
    "condition_counts": P.condition_counts_job,
    "latest_observation_dates": P.latest_observation_dates_job,
    "latest_exam_dates": P.latest_exam_dates_job,
    "unmatched_observation_patients": P.unmatched_observation_patients_job,
    "pivot_cell_conflicts": P.pivot_cell_conflicts_job,
    "patient_age": P.patient_age_job,
    "valid_feature_counts": P.valid_feature_counts_job,
    "completeness_filter": P.completeness_filter_job,
    "completeness_audit": P.completeness_audit_job,
    "cohort_profile": P.cohort_profile_job,
    "training_age_features": TR.training_age_features_job,
    "cohort_band_profile": TR.cohort_band_profile_job,
    "split_label_distribution": TR.split_label_distribution_job,
    "exam_pivot": P.exam_pivot_job,
    "point_in_time_table": P.point_in_time_table_job,
    "training_value_lineage": P.training_value_lineage_job,
    "comorbidity_paths": P.comorbidity_paths_job,
    "latest_exam_snapshot": P.latest_exam_snapshot_job,
    "assemble_training_features": TR.assemble_training_features_job,
    "mask_training_features": TR.mask_training_features_job,
    "resampled_label_distribution": TR.resampled_label_distribution_job,
}


def _sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def test_one_pass_snapshot_equals_pivot_then_join(spark, medium_dir):
    """The flagship's single aggregation equals the pivot joined back at the latest exam."""
    from vitalflow.sources.tables import read_table

    patients = read_table(spark, medium_dir, "patients")
    observations = read_table(spark, medium_dir, "observations")
    via_pivot = C.latest_exam_snapshot(patients, C.exam_pivot(C.numeric_observations(observations)))
    summary = C.observation_summary(observations)
    one_pass = patients.select("Id").join(summary, F.col("Id") == F.col("PATIENT"), "left").select(via_pivot.columns)
    assert sorted(via_pivot.collect()) == sorted(one_pass.collect())


def _cohort_case(spark):
    """The hand-worked cohort: five made-up patients (see the docstring rows below)."""
    d = dt.date
    patients = spark.createDataFrame(
        [("p1", d(1980, 1, 1), "M"), ("p2", d(1990, 1, 1), "M"), ("p3", d(1990, 1, 1), "F"),
         ("p4", d(2000, 1, 1), "U"), ("p5", d(1990, 1, 1), "F")],
        "Id string, BIRTHDATE date, GENDER string",
    )
    conditions = spark.createDataFrame(
        [("p1",), ("p1",), ("p2",), ("p3",), ("p5",)], "PATIENT string"
    )

    def ts(y, m, dd):
        return dt.datetime(y, m, dd, 10, 0, 0)

    rows = [
        ("p1", ts(2020, 1, 1), "Creatinine", "3", "numeric", 1),
        ("p1", ts(2021, 1, 1), "Body Mass Index", "30", "numeric", 2),
        ("p1", ts(2021, 1, 1), "Body temperature", "37", "numeric", 3),
        ("p1", ts(2021, 1, 1), "Heart rate", "70", "numeric", 4),
        ("p1", ts(2021, 1, 1), "Glucose", "150", "numeric", 5),
        ("p1", ts(2021, 1, 1), "Glucose", "100", "numeric", 6),
        ("p1", ts(2021, 6, 1), "Tobacco use status", "Never smoked", "text", 7),
        ("p2", ts(2020, 1, 1), "Body Mass Index", "25", "numeric", 8),
        ("p2", ts(2020, 1, 1), "Heart rate", "60", "numeric", 9),
        ("p2", ts(2020, 1, 1), "Glucose", "95", "numeric", 10),
        ("p3", ts(2020, 1, 1), "Body Mass Index", "25", "numeric", 11),
        ("p3", ts(2020, 1, 1), "Heart rate", "60", "numeric", 12),
        ("p3", ts(2020, 1, 1), "Glucose", "95", "numeric", 13),
        ("p3", ts(2020, 1, 1), "Creatinine", "0", "numeric", 14),
        ("p3", ts(2020, 1, 1), "Body temperature", "n/a", "numeric", 15),
        ("p5", ts(2019, 1, 1), "Body Mass Index", "25", "numeric", 16),
        ("p5", ts(2019, 1, 1), "Heart rate", "60", "numeric", 17),
        ("p5", ts(2019, 1, 1), "Glucose", "95", "numeric", 18),
        ("p5", ts(2019, 1, 1), "Creatinine", "1", "numeric", 19),
        ("p5", ts(2020, 1, 1), "Body Height", "170", "numeric", 20),
    ]
    observations = spark.createDataFrame(
        [(r[1], r[0], "e", "c", "x", r[2], r[3], None, r[4], r[5]) for r in rows], OBSERVATIONS_SCHEMA
    )
    return patients, conditions, observations


def test_hand_worked_cohort(spark):
    patients, conditions, observations = _cohort_case(spark)
    table = {r["Id"]: r for r in C.training_table(patients, conditions, observations, dt.date(2024, 2, 1)).collect()}
    assert sorted(table) == ["p1", "p3", "p4"]
    p1 = table["p1"]
    assert (p1["is_ill"], p1["age"], p1["gender"], p1["glucose"], p1["creatinine"]) == (1, 41, 0, 150.0, 1.0)
    p3 = table["p3"]
    assert (p3["age"], p3["creatinine"], p3["body_temperature"]) == (30, 0.0, 36.6)
    p4 = table["p4"]
    assert (p4["is_ill"], p4["age"], p4["gender"], p4["glucose"]) == (0, 24, None, 90.0)


def test_declared_schemas_match_tables(spark, small_dir):
    from vitalflow.sources.tables import read_table

    for name, schema in (("patients", PATIENTS_SCHEMA), ("conditions", CONDITIONS_SCHEMA),
                         ("observations", OBSERVATIONS_SCHEMA)):
        assert read_table(spark, small_dir, name).schema.simpleString() == schema.simpleString()


@pytest.mark.parametrize("job", [P.prepare_training_table_job, P.cohort_profile_job, P.latest_exam_snapshot_job])
def test_plans_read_observations_once_without_python(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("observations.parquet") == 1


def test_observation_summary_aggregates_before_its_shuffle(spark, small_dir):
    """Each task reduces its observation rows to one per patient before the shuffle, so a
    patient owning a large share of the rows never arrives whole at one task."""
    plan = P.prepare_training_table_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan and "partial_max" in plan


def test_pivot_over_given_descriptions(spark):
    _, _, observations = _cohort_case(spark)
    wide = C.pivot_descriptions(C.numeric_observations(observations), ["Body Height", "Glucose"])
    assert wide.columns == ["PATIENT", "DATE", "body_height", "glucose"]
    found = {(r["PATIENT"], r["DATE"].year): (r["body_height"], r["glucose"]) for r in wide.collect()}
    assert found["p5", 2020] == (170.0, None) and found["p1", 2021] == (None, 150.0) and found["p1", 2020] == (None, None)
    with pytest.raises(ValueError):
        C.pivot_descriptions(C.numeric_observations(observations), ["Body Height", "body height"])


def test_copies_of_patients_are_never_broadcast(spark):
    patients = spark.range(1, 3).select(F.col("id").cast("string").alias("Id"), F.col("id").alias("n"))
    rows = spark.createDataFrame([("1", dt.datetime(2020, 1, day), day) for day in range(1, 9)] + [("x", None, 9)], "PATIENT string, DATE timestamp, obs_seq long")
    for place in (["DATE", "obs_seq"], ["DATE"]):
        joined = C.join_patients(rows, patients, place)
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
        assert sorted((r["obs_seq"], r["n"]) for r in joined.collect()) == [(day, 1) for day in range(1, 9)]


def test_no_descriptions_are_sorted_for_the_newest_readings(spark, small_dir):
    from vitalflow.sources.tables import read_table

    observations = read_table(spark, small_dir, "observations")
    state = C.observation_state(observations, trace=["ENCOUNTER", "VALUE"])
    sorted_columns = state._jdf.queryExecution().optimizedPlan().child().output().toString()
    assert "ENCOUNTER" in sorted_columns and "DESCRIPTION" not in sorted_columns
