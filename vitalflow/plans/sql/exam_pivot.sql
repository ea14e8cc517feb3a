-- One row per numeric exam (PATIENT, DATE) with the first-written value of each measure.
WITH num AS (
  SELECT PATIENT, "DATE", DESCRIPTION, obs_seq, v AS value FROM (
    SELECT *, CASE WHEN regexp_matches(VALUE, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                   THEN TRY_CAST(trim(VALUE) AS DOUBLE) END AS v
    FROM observations WHERE TYPE = 'numeric') WHERE v IS NOT NULL AND isfinite(v) AND "DATE" IS NOT NULL
),
cells AS (
  SELECT n.PATIENT, n."DATE", m.feature_name, first(n.value ORDER BY n.obs_seq, n.value) AS value
  FROM num n JOIN measures m ON n.DESCRIPTION = m.description
  GROUP BY ALL
),
exams AS (SELECT DISTINCT PATIENT, "DATE" FROM num),
latest_exam AS (SELECT PATIENT, max("DATE") AS latest_exam_date FROM exams GROUP BY PATIENT),
snap AS (
  SELECT le.PATIENT,
    max(CASE WHEN feature_name = 'body_mass_index' THEN value END) AS m0,
    max(CASE WHEN feature_name = 'body_temperature' THEN value END) AS m1,
    max(CASE WHEN feature_name = 'heart_rate' THEN value END) AS m2,
    max(CASE WHEN feature_name = 'systolic_blood_pressure' THEN value END) AS m3,
    max(CASE WHEN feature_name = 'creatinine' THEN value END) AS m4,
    max(CASE WHEN feature_name = 'alanine_aminotransferase_[enzymatic_activity/volume]_in_serum_or_plasma' THEN value END) AS m5,
    max(CASE WHEN feature_name = 'glucose' THEN value END) AS m6,
    max(CASE WHEN feature_name = 'hemoglobin_[mass/volume]_in_blood' THEN value END) AS m7,
    max(CASE WHEN feature_name = 'leukocytes_[#/volume]_in_blood_by_automated_count' THEN value END) AS m8,
    max(CASE WHEN feature_name = 'oxygen_saturation_in_arterial_blood' THEN value END) AS m9
  FROM latest_exam le LEFT JOIN cells c ON c.PATIENT = le.PATIENT AND c."DATE" = le.latest_exam_date
  GROUP BY le.PATIENT
)
SELECT e.PATIENT, e."DATE",
  max(CASE WHEN c.feature_name = 'body_mass_index' THEN c.value END) AS "body_mass_index",
  max(CASE WHEN c.feature_name = 'body_temperature' THEN c.value END) AS "body_temperature",
  max(CASE WHEN c.feature_name = 'heart_rate' THEN c.value END) AS "heart_rate",
  max(CASE WHEN c.feature_name = 'systolic_blood_pressure' THEN c.value END) AS "systolic_blood_pressure",
  max(CASE WHEN c.feature_name = 'creatinine' THEN c.value END) AS "creatinine",
  max(CASE WHEN c.feature_name = 'alanine_aminotransferase_[enzymatic_activity/volume]_in_serum_or_plasma' THEN c.value END) AS "alanine_aminotransferase_[enzymatic_activity/volume]_in_serum_or_plasma",
  max(CASE WHEN c.feature_name = 'glucose' THEN c.value END) AS "glucose",
  max(CASE WHEN c.feature_name = 'hemoglobin_[mass/volume]_in_blood' THEN c.value END) AS "hemoglobin_[mass/volume]_in_blood",
  max(CASE WHEN c.feature_name = 'leukocytes_[#/volume]_in_blood_by_automated_count' THEN c.value END) AS "leukocytes_[#/volume]_in_blood_by_automated_count",
  max(CASE WHEN c.feature_name = 'oxygen_saturation_in_arterial_blood' THEN c.value END) AS "oxygen_saturation_in_arterial_blood"
FROM exams e LEFT JOIN cells c ON c.PATIENT = e.PATIENT AND c."DATE" = e."DATE"
GROUP BY e.PATIENT, e."DATE"
