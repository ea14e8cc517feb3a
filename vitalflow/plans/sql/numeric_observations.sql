-- Observation rows of TYPE exactly 'numeric' whose VALUE is a finite decimal number.
SELECT PATIENT, "DATE", DESCRIPTION, obs_seq, v AS value
FROM (
  SELECT *, CASE WHEN regexp_matches(VALUE, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                 THEN TRY_CAST(trim(VALUE) AS DOUBLE) END AS v
  FROM observations WHERE TYPE = 'numeric'
) WHERE v IS NOT NULL AND isfinite(v)
