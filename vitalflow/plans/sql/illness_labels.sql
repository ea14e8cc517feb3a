-- is_ill = 1 when any condition row names the patient id exactly.
SELECT p.Id, CAST(CASE WHEN EXISTS (SELECT 1 FROM conditions c WHERE c.PATIENT = p.Id) THEN 1 ELSE 0 END AS INTEGER) AS is_ill
FROM patients p
