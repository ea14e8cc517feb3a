-- Latest DATE per PATIENT over observations of any kind.
SELECT PATIENT, max("DATE") AS latest_obs_date FROM observations WHERE "DATE" IS NOT NULL GROUP BY PATIENT
