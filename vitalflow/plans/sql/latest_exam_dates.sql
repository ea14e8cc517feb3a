-- Latest numeric exam DATE per PATIENT.
WITH num AS (
  SELECT PATIENT, "DATE" FROM observations
  WHERE TYPE = 'numeric' AND "DATE" IS NOT NULL
    AND regexp_matches(VALUE, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
    AND isfinite(TRY_CAST(trim(VALUE) AS DOUBLE))
)
SELECT PATIENT, max("DATE") AS latest_exam_date FROM num GROUP BY PATIENT
