-- Per wire field: values present after decoding and after typing.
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
SELECT field, CAST(present AS BIGINT) AS present, CAST(typed AS BIGINT) AS typed, CAST(present - typed AS BIGINT) AS lost FROM (
  SELECT 'patient_id' AS field, count(b."patient_id") AS present, count(t."patient_id") AS typed FROM bronze b JOIN typed t USING ("partition", "offset")
  UNION ALL SELECT 'timestamp' AS field, count(b."timestamp") AS present, count(t."timestamp") AS typed FROM bronze b JOIN typed t USING ("partition", "offset")
  UNION ALL SELECT 'birthday' AS field, count(b."birthday") AS present, count(t."birthday") AS typed FROM bronze b JOIN typed t USING ("partition", "offset")
  UNION ALL SELECT 'gender' AS field, count(b."gender") AS present, count(t."gender") AS typed FROM bronze b JOIN typed t USING ("partition", "offset")
  UNION ALL SELECT 'body_mass_index' AS field, count(b."body_mass_index") AS present, count(t."body_mass_index") AS typed FROM bronze b JOIN typed t USING ("partition", "offset")
  UNION ALL SELECT 'body_temperature' AS field, count(b."body_temperature") AS present, count(t."body_temperature") AS typed FROM bronze b JOIN typed t USING ("partition", "offset")
  UNION ALL SELECT 'heart_rate' AS field, count(b."heart_rate") AS present, count(t."heart_rate") AS typed FROM bronze b JOIN typed t USING ("partition", "offset")
  UNION ALL SELECT 'systolic_blood_pressure' AS field, count(b."systolic_blood_pressure") AS present, count(t."systolic_blood_pressure") AS typed FROM bronze b JOIN typed t USING ("partition", "offset")
  UNION ALL SELECT 'creatinine' AS field, count(b."creatinine") AS present, count(t."creatinine") AS typed FROM bronze b JOIN typed t USING ("partition", "offset")
  UNION ALL SELECT 'alanine_aminotransferase_[enzymatic_activity/volume]_in_serum_or_plasma' AS field, count(b."alanine_aminotransferase_[enzymatic_activity/volume]_in_serum_or_plasma") AS present, count(t."alanine_aminotransferase_[enzymatic_activity/volume]_in_serum_or_plasma") AS typed FROM bronze b JOIN typed t USING ("partition", "offset")
  UNION ALL SELECT 'glucose' AS field, count(b."glucose") AS present, count(t."glucose") AS typed FROM bronze b JOIN typed t USING ("partition", "offset")
  UNION ALL SELECT 'hemoglobin_[mass/volume]_in_blood' AS field, count(b."hemoglobin_[mass/volume]_in_blood") AS present, count(t."hemoglobin_[mass/volume]_in_blood") AS typed FROM bronze b JOIN typed t USING ("partition", "offset")
  UNION ALL SELECT 'leukocytes_[#/volume]_in_blood_by_automated_count' AS field, count(b."leukocytes_[#/volume]_in_blood_by_automated_count") AS present, count(t."leukocytes_[#/volume]_in_blood_by_automated_count") AS typed FROM bronze b JOIN typed t USING ("partition", "offset")
  UNION ALL SELECT 'oxygen_saturation_in_arterial_blood' AS field, count(b."oxygen_saturation_in_arterial_blood") AS present, count(t."oxygen_saturation_in_arterial_blood") AS typed FROM bronze b JOIN typed t USING ("partition", "offset")
)
