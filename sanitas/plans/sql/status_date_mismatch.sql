-- with: _register_current
SELECT s.status_id, s.vaccination_id, e.vaccination_date, s.date_given,
       CAST(s.date_given - e.vaccination_date AS INTEGER) AS days_apart
FROM st_cur s JOIN ep_cur e ON e.vaccination_id = s.vaccination_id
WHERE s.date_given IS NOT NULL AND e.vaccination_date IS NOT NULL AND s.date_given <> e.vaccination_date
