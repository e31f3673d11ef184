-- with: _register_current
, red AS (SELECT person_id, vaccine_id, count(*) AS n_episodes, min(vaccination_date) AS first_date,
                 max(vaccination_date) AS last_date FROM ep_cur GROUP BY 1, 2)
SELECT r.person_id, r.vaccine_id, r.n_episodes, r.first_date, r.last_date, p.first_name, p.last_name, p.dob,
       v.vaccine_name, v.manufacturer
FROM red r LEFT JOIN pe_cur p ON p.person_id = r.person_id LEFT JOIN air_vaccine v ON v.vaccine_id = r.vaccine_id
