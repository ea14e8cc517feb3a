-- Training gender code: exactly 'M' -> 0, exactly 'F' -> 1, anything else null.
SELECT Id, CAST(CASE WHEN GENDER = 'M' THEN 0 WHEN GENDER = 'F' THEN 1 END AS INTEGER) AS gender FROM patients
