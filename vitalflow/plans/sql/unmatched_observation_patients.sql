-- Observation PATIENT values equal to no patient Id, with row counts and last date.
SELECT o.PATIENT, CAST(count(*) AS BIGINT) AS n_rows, max(o."DATE") AS last_date
FROM observations o
WHERE o.PATIENT IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.Id = o.PATIENT)
GROUP BY o.PATIENT
