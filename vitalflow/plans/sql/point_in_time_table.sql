-- The training table with each measure's last value from before the day of the label.
WITH num AS (
  SELECT PATIENT, "DATE", DESCRIPTION, obs_seq, v AS value FROM (
    SELECT *, CASE WHEN regexp_matches(VALUE, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                   THEN TRY_CAST(trim(VALUE) AS DOUBLE) END AS v
    FROM observations WHERE TYPE = 'numeric') WHERE v IS NOT NULL AND isfinite(v) AND "DATE" IS NOT NULL
),
labels AS (
  SELECT p.Id, p.BIRTHDATE, p.GENDER, CASE WHEN c.PATIENT IS NULL THEN 0 ELSE 1 END AS is_ill,
    coalesce(c.first_start, DATE '2024-02-01') AS label_date
  FROM patients p LEFT JOIN (SELECT PATIENT, min("START") AS first_start FROM conditions GROUP BY PATIENT) c ON c.PATIENT = p.Id
),
earlier AS (
  SELECT l.Id, m.feature_name, first(n.value ORDER BY n."DATE" DESC, n.obs_seq, n.value) AS value
  FROM labels l JOIN num n ON n.PATIENT = l.Id AND timezone('UTC', n."DATE") < l.label_date JOIN measures m ON n.DESCRIPTION = m.description
  GROUP BY ALL
),
base AS (
  SELECT l.Id, l.is_ill, l.label_date, CAST(floor(datediff('day', l.BIRTHDATE, l.label_date) / 365) AS INTEGER) AS age,
    CASE WHEN l.GENDER = 'M' THEN 0 WHEN l.GENDER = 'F' THEN 1 END AS gender,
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
  FROM labels l LEFT JOIN earlier e ON e.Id = l.Id
  GROUP BY l.Id, l.is_ill, l.label_date, l.BIRTHDATE, l.GENDER
),
counted AS (
  SELECT *, (CASE WHEN age IS NOT NULL AND age <> 0 THEN 1 ELSE 0 END)
          + (CASE WHEN gender IS NOT NULL AND gender <> 0 THEN 1 ELSE 0 END)
          + (CASE WHEN m0 IS NOT NULL AND m0 <> 0 THEN 1 ELSE 0 END) + (CASE WHEN m1 IS NOT NULL AND m1 <> 0 THEN 1 ELSE 0 END)
          + (CASE WHEN m2 IS NOT NULL AND m2 <> 0 THEN 1 ELSE 0 END) + (CASE WHEN m3 IS NOT NULL AND m3 <> 0 THEN 1 ELSE 0 END)
          + (CASE WHEN m4 IS NOT NULL AND m4 <> 0 THEN 1 ELSE 0 END) + (CASE WHEN m5 IS NOT NULL AND m5 <> 0 THEN 1 ELSE 0 END)
          + (CASE WHEN m6 IS NOT NULL AND m6 <> 0 THEN 1 ELSE 0 END) + (CASE WHEN m7 IS NOT NULL AND m7 <> 0 THEN 1 ELSE 0 END)
          + (CASE WHEN m8 IS NOT NULL AND m8 <> 0 THEN 1 ELSE 0 END) + (CASE WHEN m9 IS NOT NULL AND m9 <> 0 THEN 1 ELSE 0 END) AS n_valid
  FROM base
)
SELECT Id, is_ill, label_date, age, gender,
  coalesce(m0, 22.0) AS body_mass_index,
  coalesce(m1, 36.6) AS body_temperature,
  coalesce(m2, 80.0) AS heart_rate,
  coalesce(m3, 120.0) AS systolic_blood_pressure,
  coalesce(m4, 1.0) AS creatinine,
  coalesce(m5, 30.0) AS "alanine_aminotransferase_[enzymatic_activity/volume]_in_serum_or_plasma",
  coalesce(m6, 90.0) AS glucose,
  coalesce(m7, 14.0) AS "hemoglobin_[mass/volume]_in_blood",
  coalesce(m8, 7.0) AS "leukocytes_[#/volume]_in_blood_by_automated_count",
  coalesce(m9, 98.0) AS oxygen_saturation_in_arterial_blood
FROM counted
WHERE is_ill = 0 OR (is_ill = 1 AND n_valid >= 5)
