-- Age in whole years (days // 365, floored) at the latest observation, else at 2024-02-01.
WITH lo AS (SELECT PATIENT, max("DATE") AS d FROM observations WHERE "DATE" IS NOT NULL GROUP BY PATIENT)
SELECT p.Id, p.BIRTHDATE,
  coalesce(timezone('UTC', lo.d), TIMESTAMP '2024-02-01 00:00:00') AS latest_obs_date,
  CAST(floor(datediff('day', p.BIRTHDATE, CAST(coalesce(timezone('UTC', lo.d), TIMESTAMP '2024-02-01 00:00:00') AS DATE)) / 365) AS INTEGER) AS age
FROM patients p LEFT JOIN lo ON lo.PATIENT = p.Id
