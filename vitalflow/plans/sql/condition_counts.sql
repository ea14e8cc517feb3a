-- Condition rows per PATIENT value, repeats counted.
SELECT PATIENT, CAST(count(*) AS BIGINT) AS condition_rows FROM conditions GROUP BY PATIENT
