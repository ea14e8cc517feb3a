"""Preparation of the labelled training table from patients, conditions and observations.

Every operator is a lazy DataFrame transformation. The large input is ``observations``
(long-form, one row per measured value, heavily skewed towards monitored patients); it
is read once, filtered and projected at the scan, and reduced by partial (map-side)
aggregation before any shuffle, so a patient owning a large share of the rows never
lands whole in one task. Patient-level sides are one row per key and are joined on the
patient id; Spark co-partitions them with the aggregates' output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.functions import (
    age_at_observation,
    day_of,
    parse_decimal,
    training_gender_code,
    wall_clock_utc,
)
from vitalflow.spec import IDENTIFYING_COLUMNS, MEASURES, Measure

MIN_VALID_FEATURES = 5


def as_of_column(as_of: dt.date | str | None) -> Column:
    """The processing date as a column; today when not given."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))


# ---------------------------------------------------------------------------------------
# Patients and conditions


def strip_patient_identifiers(patients: DataFrame, columns: Sequence[str] = IDENTIFYING_COLUMNS) -> DataFrame:
    """Drop identifying and demographic columns when present; everything else stays in order."""
    present = {c.lower() for c in patients.columns}
    return patients.drop(*[c for c in columns if c.lower() in present])


def gender_codes(patients: DataFrame) -> DataFrame:
    """Id and the training gender code (M -> 0, F -> 1, else null)."""
    return patients.select("Id", training_gender_code(F.col("GENDER")).alias("gender"))


def condition_counts(conditions: DataFrame) -> DataFrame:
    """Condition rows per PATIENT value, repeats counted."""
    return conditions.groupBy("PATIENT").agg(F.count(F.lit(1)).alias("condition_rows"))


def condition_flags(conditions: DataFrame) -> DataFrame:
    """Distinct patient ids having at least one condition row (aggregated before the join)."""
    return conditions.select(F.col("PATIENT").alias("_cond_patient")).where(F.col("_cond_patient").isNotNull()).distinct()


def illness_labels(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """Id and is_ill = 1 when any condition row names the Id exactly, else 0."""
    flags = condition_flags(conditions)
    return (
        patients.select("Id")
        .join(flags, F.col("Id") == F.col("_cond_patient"), "left")
        .select("Id", F.col("_cond_patient").isNotNull().cast("int").alias("is_ill"))
    )


# ---------------------------------------------------------------------------------------
# Observations


def numeric_observations(observations: DataFrame) -> DataFrame:
    """Rows of TYPE exactly 'numeric' whose VALUE reads as a finite decimal number."""
    value = parse_decimal(F.col("VALUE"))
    return (
        observations.where(F.col("TYPE") == F.lit("numeric"))
        .select("PATIENT", "DATE", "DESCRIPTION", "obs_seq", value.alias("value"))
        .where(F.col("value").isNotNull())
    )


def _first_in_file_order(cond: Column) -> Column:
    """The value of the first-written row (smallest obs_seq) meeting cond. Rows equal in
    obs_seq are copies, so no further tie-break is needed; the primitive ordering keeps
    the aggregate a hash aggregate."""
    return F.min_by(F.when(cond, F.col("value")), F.when(cond, F.col("obs_seq")))


def column_name(description: str) -> str:
    """A description as a column name: lower case, spaces as underscores."""
    return description.lower().replace(" ", "_")


def pivot_descriptions(numeric_obs: DataFrame, descriptions: Sequence[str]) -> DataFrame:
    """Long -> wide: one row per (PATIENT, DATE) exam, one column per given description,
    named by ``column_name``.

    Every exam of a numeric row counts, also when it has none of the descriptions (its
    value columns are then null). Descriptions match exactly. When a cell holds several
    rows, the first written one wins (smallest obs_seq, then smaller value). Rows with a
    null DATE are not exams. Descriptions that share a column name are an error.
    """
    names = [column_name(d) for d in descriptions]
    if len(set(names)) < len(names):
        raise ValueError(f"descriptions share a column name: {sorted(n for n in set(names) if names.count(n) > 1)}")
    desc = F.col("DESCRIPTION")
    return (
        numeric_obs.where(F.col("DATE").isNotNull())
        .groupBy("PATIENT", "DATE")
        .agg(*[_first_in_file_order(desc == F.lit(d)).alias(name) for d, name in zip(descriptions, names)])
    )


def exam_pivot(numeric_obs: DataFrame, measures: Sequence[Measure] = MEASURES) -> DataFrame:
    """The exams with one column per model measure."""
    wide = pivot_descriptions(numeric_obs, [m.description for m in measures])
    return wide.withColumnsRenamed({column_name(m.description): m.feature_name for m in measures})


def latest_exam_dates(exams: DataFrame) -> DataFrame:
    """Greatest exam DATE per PATIENT, of exams or of their single numeric observations.
    Rows without a date are no exams."""
    return exams.where(F.col("DATE").isNotNull()).groupBy("PATIENT").agg(F.max("DATE").alias("latest_exam_date"))


def latest_observation_dates(observations: DataFrame) -> DataFrame:
    """Greatest DATE per PATIENT over rows of any kind; patients with only null dates drop out."""
    return (
        observations.where(F.col("DATE").isNotNull())
        .groupBy("PATIENT")
        .agg(F.max("DATE").alias("latest_obs_date"))
    )


def observation_state(observations: DataFrame, measures: Sequence[Measure] = MEASURES, trace: Sequence[str] = ()) -> DataFrame:
    """One pass over observations: per PATIENT the number of rows, the latest observation
    date, the latest numeric exam date and for each measure its newest reading ``_m<id>``
    as (-time, obs_seq, value), followed by the columns named in ``trace``.

    All of it can be merged by ``merge_states``, so states of separate files give that of
    all. Each measure takes the latest date, then the first-written row.

    The partial (map-side) aggregation leaves at most one row per patient per task before
    the shuffle. A struct minimum sorts the rows that a task reads, and spills them where
    memory ends. They are kept narrow for that: a number stands for the description, and
    only readings of the measures keep the traced columns. (It measured faster here than a
    hash aggregate over an equivalent DECIMAL(38) key.)
    """
    known = list(dict.fromkeys(m.description for m in measures))
    which = F.coalesce(*[F.when(F.col("DESCRIPTION") == F.lit(text), F.lit(i)) for i, text in enumerate(known)])
    parsed = observations.select(
        "PATIENT", "DATE", "obs_seq", *trace, which.alias("_which"),
        F.when(F.col("TYPE") == F.lit("numeric"), parse_decimal(F.col("VALUE"))).alias("_v"),
    )
    reading = F.col("_which").isNotNull() & F.col("_v").isNotNull() & F.col("DATE").isNotNull()
    rows = parsed.select("PATIENT", "DATE", "obs_seq", "_v", F.when(reading, F.col("_which")).alias("_which"),
                         *[F.when(reading, F.col(c)).alias(c) for c in trace])
    newest_first = F.struct((-F.unix_micros(F.col("DATE"))).alias("t"), F.col("obs_seq").alias("s"), F.col("_v").alias("v"), *trace)
    return rows.groupBy("PATIENT").agg(
        F.count(F.lit(1)).alias("observation_rows"),
        F.max("DATE").alias("latest_obs_date"),
        F.max(F.when(F.col("_v").isNotNull(), F.col("DATE"))).alias("latest_exam_date"),
        *[F.min(F.when(F.col("_which") == known.index(m.description), newest_first)).alias(f"_m{m.measure_id}") for m in measures])


def merge_states(states: DataFrame, measures: Sequence[Measure] = MEASURES) -> DataFrame:
    """Several states of the same patients, as rows of one table, as one state."""
    return states.groupBy("PATIENT").agg(
        F.sum("observation_rows").alias("observation_rows"), F.max("latest_obs_date").alias("latest_obs_date"),
        F.max("latest_exam_date").alias("latest_exam_date"), *[F.min(f"_m{m.measure_id}").alias(f"_m{m.measure_id}") for m in measures])


def summary_of_state(state: DataFrame, measures: Sequence[Measure] = MEASURES) -> DataFrame:
    """The state with the ten measures of the latest exam as columns (the whole last exam;
    older values never carry forward); ``_m<id>`` stays where it belongs to that exam."""
    exam_t = -F.unix_micros(F.col("latest_exam_date"))
    last = [F.when(F.col(f"_m{m.measure_id}.t") == exam_t, F.col(f"_m{m.measure_id}")) for m in measures]
    return state.select(
        "PATIENT", "observation_rows", "latest_obs_date", "latest_exam_date",
        *[reading["v"].alias(m.feature_name) for m, reading in zip(measures, last)],
        *[reading.alias(f"_m{m.measure_id}") for m, reading in zip(measures, last)])


def observation_summary(observations: DataFrame, measures: Sequence[Measure] = MEASURES) -> DataFrame:
    """Per PATIENT the number of rows, the latest dates and the ten measures of the latest
    exam. The same result as joining ``exam_pivot`` back at ``latest_exam_dates``, but the
    large table is scanned and shuffled once."""
    return summary_of_state(observation_state(observations, measures), measures).drop(*[f"_m{m.measure_id}" for m in measures])


def latest_exam_snapshot(patients: DataFrame, pivot: DataFrame, measures: Sequence[Measure] = MEASURES) -> DataFrame:
    """Each patient with the whole exam at its latest exam date (null when never examined)."""
    latest = latest_exam_dates(pivot).withColumnRenamed("PATIENT", "_p")
    exams = pivot.withColumnRenamed("PATIENT", "_q").withColumnRenamed("DATE", "_d")
    return (
        patients.select("Id")
        .join(latest, F.col("Id") == F.col("_p"), "left")
        .join(exams, (F.col("Id") == F.col("_q")) & (F.col("latest_exam_date") == F.col("_d")), "left")
        .select("Id", "latest_exam_date", *[m.feature_name for m in measures])
    )


def latest_exams(patients: DataFrame, observations: DataFrame, measures: Sequence[Measure] = MEASURES) -> DataFrame:
    """The result of ``latest_exam_snapshot`` from a single pass over observations."""
    summary = observation_summary(observations, measures)
    return patients.select("Id").join(summary, F.col("Id") == F.col("PATIENT"), "left").select(
        "Id", "latest_exam_date", *[m.feature_name for m in measures])


def unmatched_observation_patients(observations: DataFrame, patients: DataFrame) -> DataFrame:
    """Observation PATIENT values that equal no patient Id exactly, with row counts."""
    per_patient = (
        observations.where(F.col("PATIENT").isNotNull())
        .groupBy("PATIENT")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max("DATE").alias("last_date"))
    )
    return per_patient.join(patients.select("Id"), F.col("PATIENT") == F.col("Id"), "left_anti")


def pivot_cell_conflicts(numeric_obs: DataFrame, measures: Sequence[Measure] = MEASURES) -> DataFrame:
    """Measure cells (PATIENT, DATE, DESCRIPTION) recorded more than once, with the kept value."""
    descriptions = [m.description for m in measures]
    return (
        numeric_obs.where(F.col("DATE").isNotNull() & F.col("DESCRIPTION").isin(descriptions))
        .groupBy("PATIENT", "DATE", "DESCRIPTION")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("value").alias("n_values"),
            F.min_by("value", "obs_seq").alias("first_value"),
        )
        .where(F.col("n_rows") > 1)
    )


def patient_history_features(numeric_obs: DataFrame, patients: DataFrame, measures: Sequence[Measure] = MEASURES) -> DataFrame:
    """One row per patient and model measure over the patient's whole history: number of
    readings, first and last date, last and mean value, and the trend per 365 days.

    Rows of one exam cell are one reading, the first written. The trend is the slope of
    the least-squares line, rounded to 4 decimals; a single reading has none. Both
    aggregates reduce each task's rows before their shuffle, so a patient with very many
    rows is spread over the tasks.
    """
    names = F.create_map(*[F.lit(text) for m in measures for text in (m.description, m.feature_name)])
    readings = (
        numeric_obs.where(F.col("DATE").isNotNull() & F.col("DESCRIPTION").isin([m.description for m in measures]))
        .groupBy("PATIENT", "DATE", "DESCRIPTION")
        .agg(F.min_by("value", "obs_seq").alias("value"))
    )
    years = F.unix_micros("DATE") / F.lit(365 * 86_400 * 1_000_000.0)
    history = readings.groupBy("PATIENT", "DESCRIPTION").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("DATE").alias("first_date"),
        F.max("DATE").alias("last_date"),
        F.max_by("value", "DATE").alias("last_value"),
        F.avg("value").alias("mean_value"),
        F.round(F.regr_slope(F.col("value"), years), 4).alias("trend_per_year"),
    )
    known = history.join(patients.select("Id"), F.col("PATIENT") == F.col("Id"), "left_semi")
    return known.select(
        F.col("PATIENT").alias("Id"), names[F.col("DESCRIPTION")].alias("feature_name"),
        "readings", "first_date", "last_date", "last_value", "mean_value", "trend_per_year")


# ---------------------------------------------------------------------------------------
# Ages, completeness and the training table


def patient_age(patients: DataFrame, latest_obs: DataFrame, as_of=None) -> DataFrame:
    """Age in whole years (days // 365) at the latest observation, or at ``as_of`` when
    the patient was never observed. Ages are not clipped."""
    latest = latest_obs.select(F.col("PATIENT").alias("_p"), "latest_obs_date")
    joined = patients.select("Id", "BIRTHDATE").join(latest, F.col("Id") == F.col("_p"), "left")
    return joined.select("Id", "BIRTHDATE", *_age_columns(F.col("latest_obs_date"), as_of))


def _age_columns(latest_obs_date: Column, as_of) -> list[Column]:
    at = F.coalesce(wall_clock_utc(latest_obs_date), F.to_timestamp_ntz(as_of_column(as_of)))
    return [
        at.alias("latest_obs_date"),
        age_at_observation(F.col("BIRTHDATE"), day_of(at)).alias("age"),
    ]


def count_valid(columns: Sequence[Column]) -> Column:
    """Per row, how many of the columns are non-null and non-zero."""
    total = F.lit(0)
    for c in columns:
        total = total + F.when(c.isNotNull() & (c != 0), 1).otherwise(0)
    return total.cast("int")


def completeness_predicate(min_valid: int = MIN_VALID_FEATURES) -> Column:
    """Healthy rows always pass; ill rows need at least ``min_valid`` valid features."""
    return (F.col("is_ill") == 0) | ((F.col("is_ill") == 1) & (F.col("n_valid") >= F.lit(min_valid)))


def cohort_features(
    patients: DataFrame,
    conditions: DataFrame,
    observations: DataFrame,
    as_of=None,
    measures: Sequence[Measure] = MEASURES,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Every patient with label, age, gender, latest dates, raw (unfilled) measures and
    the count of valid features. The shared core of the preparation job.

    With ``keep_unmatched``, observation patients that no patient record names follow as
    rows with a null Id and their ``observation_rows``."""
    return features_of_summary(patients, conditions, observation_summary(observations, measures), as_of, measures, keep_unmatched)


def features_of_summary(patients: DataFrame, conditions: DataFrame, summary: DataFrame, as_of=None, measures: Sequence[Measure] = MEASURES,
                        keep_unmatched: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """``cohort_features`` from a summary of the observations; its columns named in
    ``keep`` stay."""
    summary = summary.withColumnRenamed("PATIENT", "_p")
    flags = condition_flags(conditions)
    joined = (
        patients.select("Id", "BIRTHDATE", "GENDER")
        .join(summary, F.col("Id") == F.col("_p"), "full" if keep_unmatched else "left")
        .join(flags, F.col("Id") == F.col("_cond_patient"), "left")
    )
    names = [m.feature_name for m in measures]
    with_age = joined.select(
        "Id",
        F.col("_cond_patient").isNotNull().cast("int").alias("is_ill"),
        *_age_columns(F.col("latest_obs_date"), as_of),
        training_gender_code(F.col("GENDER")).alias("gender"),
        F.col("latest_obs_date").isNotNull().alias("has_observation"),
        "latest_exam_date",
        "observation_rows",
        *names,
        *keep,
    )
    return with_age.withColumn("n_valid", count_valid([F.col("age"), F.col("gender")] + [F.col(n) for n in names]))


def impute_defaults(df: DataFrame, measures: Sequence[Measure] = MEASURES) -> DataFrame:
    """Fill missing measures with their healthy default; zeros, age and gender stay."""
    fills = {m.feature_name: F.coalesce(F.col(m.feature_name).cast("double"), F.lit(float(m.default_value)))
             for m in measures if m.feature_name in df.columns}
    return df.withColumns(fills)


def training_table(
    patients: DataFrame,
    conditions: DataFrame,
    observations: DataFrame,
    as_of=None,
    min_valid: int = MIN_VALID_FEATURES,
    measures: Sequence[Measure] = MEASURES,
) -> DataFrame:
    """The labelled training table: one row per kept patient with
    Id, is_ill, age, gender and the ten measures, gaps filled with healthy defaults.

    Ill patients with fewer than ``min_valid`` valid features (non-null, non-zero, among
    age, gender and the measures, before filling) are dropped; healthy ones are kept.
    """
    return complete_and_fill(cohort_features(patients, conditions, observations, as_of, measures), min_valid, measures)


def complete_and_fill(features: DataFrame, min_valid: int = MIN_VALID_FEATURES, measures: Sequence[Measure] = MEASURES, keep: Sequence[str] = ()) -> DataFrame:
    """The rows with enough valid features, gaps filled, as the training table has them."""
    kept = features.where(completeness_predicate(min_valid))
    return impute_defaults(kept.select("Id", "is_ill", *keep, "age", "gender", *[m.feature_name for m in measures]), measures)


# Copies of the patient side of a join, over which the rows of one patient are dealt out.
PATIENT_COPIES = 16


def join_patients(observations: DataFrame, patients: DataFrame, place: Sequence[str] = ("DATE", "obs_seq")) -> DataFrame:
    """Observations or exams with the columns of their patient (``patients`` has one row per Id).

    One patient may own a large share of the rows, so they are dealt out by their ``place``,
    and each share meets its own copy of the patient. The copies are never broadcast: Spark
    would judge them by the size of ``patients`` alone, and every task would hold them all."""
    copies = patients.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(PATIENT_COPIES - 1)))).hint("merge")
    dealt = observations.withColumn("_share", F.pmod(F.xxhash64(*place), F.lit(PATIENT_COPIES)).cast("int"))
    return dealt.join(copies, (F.col("PATIENT") == F.col("Id")) & (F.col("_share") == F.col("_copy"))).drop("_copy", "_share")
