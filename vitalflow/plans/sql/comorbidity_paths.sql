-- Ordered pairs of conditions that patients have both of, and which begins first.
WITH onset AS (
  SELECT PATIENT, CODE, min("START") AS start FROM conditions WHERE PATIENT IN (SELECT Id FROM patients) GROUP BY PATIENT, CODE
),
sizes AS (SELECT CODE, count(*) AS n FROM onset GROUP BY CODE)
SELECT a.CODE AS first_code, b.CODE AS next_code, count(*) AS patients_both,
  count(*) FILTER (a.start < b.start) AS patients_in_order,
  avg(datediff('day', a.start, b.start)) FILTER (a.start < b.start) AS mean_days,
  count(*) * (SELECT count(*) FROM patients) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM onset a JOIN onset b ON a.PATIENT = b.PATIENT AND a.CODE <> b.CODE JOIN sizes x ON x.CODE = a.CODE JOIN sizes y ON y.CODE = b.CODE
GROUP BY a.CODE, b.CODE
