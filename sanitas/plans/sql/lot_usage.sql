-- with: _register_current
SELECT e.lot_number, e.vaccine_id, v.vaccine_name, count(*) AS episodes, count(DISTINCT e.person_id) AS people,
       count(DISTINCT e.site) AS sites, min(e.vaccination_date) AS first_date, max(e.vaccination_date) AS last_date
FROM ep_cur e LEFT JOIN air_vaccine v ON v.vaccine_id = e.vaccine_id
WHERE e.lot_number IS NOT NULL GROUP BY 1, 2, 3
