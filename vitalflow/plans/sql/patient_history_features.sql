-- History of every model measure per known patient: readings, dates, last and mean value, trend per 365 days.
WITH num AS (
  SELECT PATIENT, "DATE", DESCRIPTION, obs_seq, v AS value FROM (
    SELECT *, CASE WHEN regexp_matches(VALUE, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                   THEN TRY_CAST(trim(VALUE) AS DOUBLE) END AS v
    FROM observations WHERE TYPE = 'numeric') WHERE v IS NOT NULL AND isfinite(v) AND "DATE" IS NOT NULL
),
readings AS (
  SELECT PATIENT, "DATE", DESCRIPTION, first(value ORDER BY obs_seq, value) AS value
  FROM num WHERE PATIENT IN (SELECT Id FROM patients) GROUP BY PATIENT, "DATE", DESCRIPTION
)
SELECT r.PATIENT AS Id, m.feature_name, CAST(count(*) AS BIGINT) AS readings, min(r."DATE") AS first_date, max(r."DATE") AS last_date,
       arg_max(r.value, r."DATE") AS last_value, avg(r.value) AS mean_value,
       CASE WHEN count(*) > 1 THEN round(regr_slope(r.value, epoch(r."DATE") / (365 * 86400.0)), 4) END AS trend_per_year
FROM readings r JOIN (SELECT DISTINCT description, feature_name FROM measures) m ON r.DESCRIPTION = m.description
GROUP BY r.PATIENT, m.feature_name
