-- The 17-value model input of every silver record, gaps filled with defaults.
WITH msg AS (
  SELECT "partition", "offset", decode(value) AS j FROM feed_messages
),
bronze AS (
  SELECT "partition", "offset",
    CASE WHEN json_valid(j) THEN json_extract_string(j, '$."patient_id"') END AS "patient_id",
    CASE WHEN json_valid(j) THEN json_extract_string(j, '$."timestamp"') END AS "timestamp",
    CASE WHEN json_valid(j) THEN json_extract_string(j, '$."birthday"') END AS "birthday",
    CASE WHEN json_valid(j) THEN json_extract_string(j, '$."gender"') END AS "gender",
    CASE WHEN json_valid(j) THEN json_extract_string(j, '$."body_mass_index"') END AS "body_mass_index",
    CASE WHEN json_valid(j) THEN json_extract_string(j, '$."body_temperature"') END AS "body_temperature",
    CASE WHEN json_valid(j) THEN json_extract_string(j, '$."heart_rate"') END AS "heart_rate",
    CASE WHEN json_valid(j) THEN json_extract_string(j, '$."systolic_blood_pressure"') END AS "systolic_blood_pressure",
    CASE WHEN json_valid(j) THEN json_extract_string(j, '$."creatinine"') END AS "creatinine",
    CASE WHEN json_valid(j) THEN json_extract_string(j, '$."alanine_aminotransferase_[enzymatic_activity/volume]_in_serum_or_plasma"') END AS "alanine_aminotransferase_[enzymatic_activity/volume]_in_serum_or_plasma",
    CASE WHEN json_valid(j) THEN json_extract_string(j, '$."glucose"') END AS "glucose",
    CASE WHEN json_valid(j) THEN json_extract_string(j, '$."hemoglobin_[mass/volume]_in_blood"') END AS "hemoglobin_[mass/volume]_in_blood",
    CASE WHEN json_valid(j) THEN json_extract_string(j, '$."leukocytes_[#/volume]_in_blood_by_automated_count"') END AS "leukocytes_[#/volume]_in_blood_by_automated_count",
    CASE WHEN json_valid(j) THEN json_extract_string(j, '$."oxygen_saturation_in_arterial_blood"') END AS "oxygen_saturation_in_arterial_blood"
  FROM msg
),
typed AS (
  SELECT "partition", "offset",
    "patient_id",
    TRY_CAST("timestamp" AS TIMESTAMPTZ) AS "timestamp",
    TRY_CAST("birthday" AS DATE) AS "birthday",
    CASE WHEN regexp_matches("gender", '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim("gender") AS INTEGER) END AS "gender",
    TRY_CAST("body_mass_index" AS DOUBLE) AS "body_mass_index",
    TRY_CAST("body_temperature" AS DOUBLE) AS "body_temperature",
    CASE WHEN regexp_matches("heart_rate", '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim("heart_rate") AS INTEGER) END AS "heart_rate",
    CASE WHEN regexp_matches("systolic_blood_pressure", '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim("systolic_blood_pressure") AS INTEGER) END AS "systolic_blood_pressure",
    TRY_CAST("creatinine" AS DOUBLE) AS "creatinine",
    TRY_CAST("alanine_aminotransferase_[enzymatic_activity/volume]_in_serum_or_plasma" AS DOUBLE) AS "alanine_aminotransferase_[enzymatic_activity/volume]_in_serum_or_plasma",
    TRY_CAST("glucose" AS DOUBLE) AS "glucose",
    TRY_CAST("hemoglobin_[mass/volume]_in_blood" AS DOUBLE) AS "hemoglobin_[mass/volume]_in_blood",
    TRY_CAST("leukocytes_[#/volume]_in_blood_by_automated_count" AS DOUBLE) AS "leukocytes_[#/volume]_in_blood_by_automated_count",
    CASE WHEN regexp_matches("oxygen_saturation_in_arterial_blood", '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim("oxygen_saturation_in_arterial_blood") AS INTEGER) END AS "oxygen_saturation_in_arterial_blood"
  FROM bronze
),
aged AS (
  SELECT *, CAST(trunc(datediff('day', birthday, DATE '2024-02-01') / 365) AS INTEGER) AS age FROM typed
),
banded AS (
  SELECT *, CASE WHEN age >= 0 AND age < 18 THEN '0-17' WHEN age >= 18 AND age < 35 THEN '18-34'
    WHEN age >= 35 AND age < 50 THEN '35-49' WHEN age >= 50 AND age < 65 THEN '50-64'
    WHEN age >= 65 AND age < 80 THEN '65-79' WHEN age >= 80 THEN '80+' END AS age_group FROM aged
)
SELECT patient_id, [CAST(coalesce(age_group = '0-17', false) AS DOUBLE), CAST(coalesce(age_group = '18-34', false) AS DOUBLE), CAST(coalesce(age_group = '35-49', false) AS DOUBLE), CAST(coalesce(age_group = '50-64', false) AS DOUBLE), CAST(coalesce(age_group = '65-79', false) AS DOUBLE), CAST(coalesce(age_group = '80+', false) AS DOUBLE), coalesce(CAST(gender AS DOUBLE), 0.0), coalesce(CAST("body_mass_index" AS DOUBLE), 22.0), coalesce(CAST("body_temperature" AS DOUBLE), 36.6), coalesce(CAST("heart_rate" AS DOUBLE), 80.0), coalesce(CAST("systolic_blood_pressure" AS DOUBLE), 120.0), coalesce(CAST("creatinine" AS DOUBLE), 1.0), coalesce(CAST("alanine_aminotransferase_[enzymatic_activity/volume]_in_serum_or_plasma" AS DOUBLE), 30.0), coalesce(CAST("glucose" AS DOUBLE), 90.0), coalesce(CAST("hemoglobin_[mass/volume]_in_blood" AS DOUBLE), 14.0), coalesce(CAST("leukocytes_[#/volume]_in_blood_by_automated_count" AS DOUBLE), 7.0), coalesce(CAST("oxygen_saturation_in_arterial_blood" AS DOUBLE), 98.0)] AS features FROM banded
