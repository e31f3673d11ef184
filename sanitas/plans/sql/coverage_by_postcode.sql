-- with: _register_current
SELECT p.postcode, v.vaccine_name, count(DISTINCT e.person_id) AS people, count(*) AS episodes
FROM ep_cur e LEFT JOIN pe_cur p ON p.person_id = e.person_id LEFT JOIN air_vaccine v ON v.vaccine_id = e.vaccine_id
GROUP BY 1, 2
