-- with: _register_current
, aged AS (
  SELECT e.person_id, e.vaccination_date AS given, p.dob, date_sub('year', p.dob, e.vaccination_date) AS age
  FROM ep_cur e LEFT JOIN pe_cur p ON p.person_id = e.person_id
  WHERE e.vaccination_date IS NOT NULL
)
SELECT CAST(year(given) AS INTEGER) AS year,
  CASE WHEN dob IS NULL OR dob > given THEN 'unknown' WHEN age = 0 THEN '0' WHEN age <= 3 THEN '1-3'
    WHEN age <= 11 THEN '4-11' WHEN age <= 13 THEN '12-13' WHEN age <= 16 THEN '14-16' WHEN age <= 64 THEN '17-64'
    ELSE '65+' END AS age_group,
  count(*) AS episodes, count(DISTINCT person_id) AS people, count(*) / 365.0 AS daily_average
FROM aged GROUP BY 1, 2
