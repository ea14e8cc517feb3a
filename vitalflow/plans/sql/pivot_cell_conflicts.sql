-- Measure cells with more than one numeric row, and the first value in file order.
WITH num AS (
  SELECT PATIENT, "DATE", DESCRIPTION, obs_seq, v AS value FROM (
    SELECT *, CASE WHEN regexp_matches(VALUE, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                   THEN TRY_CAST(trim(VALUE) AS DOUBLE) END AS v
    FROM observations WHERE TYPE = 'numeric') WHERE v IS NOT NULL AND isfinite(v) AND "DATE" IS NOT NULL
)
SELECT PATIENT, "DATE", DESCRIPTION, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT value) AS BIGINT) AS n_values,
       first(value ORDER BY obs_seq, value) AS first_value
FROM num WHERE DESCRIPTION IN (SELECT description FROM measures)
GROUP BY PATIENT, "DATE", DESCRIPTION HAVING count(*) > 1
