-- with: _register_current
SELECT e.vaccination_date, e.vaccine_id, v.vaccine_name, count(*) AS episodes, count(DISTINCT e.person_id) AS people
FROM ep_cur e LEFT JOIN air_vaccine v ON v.vaccine_id = e.vaccine_id
WHERE e.vaccination_date IS NOT NULL GROUP BY 1, 2, 3
