-- with: _register_current
, given AS (
  SELECT person_id, vaccine_id, count(*) AS doses, max(vaccination_date) AS last_date
  FROM ep_cur WHERE vaccination_date <= DATE '2023-12-31' GROUP BY 1, 2
)
SELECT g.person_id, g.vaccine_id, g.doses, g.last_date, s.dose_number AS next_dose,
  g.last_date + CAST(s.due_days AS INTEGER) AS due_date,
  coalesce(g.last_date + CAST(s.due_days AS INTEGER) < DATE '2023-12-31', false) AS overdue
FROM given g LEFT JOIN air_schedule s ON s.vaccine_id = g.vaccine_id AND s.dose_number = g.doses + 1
WHERE g.vaccine_id IN (SELECT vaccine_id FROM air_schedule)
