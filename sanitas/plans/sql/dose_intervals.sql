-- with: _register_current
, o AS (SELECT vaccination_id, person_id, vaccine_id, vaccination_date,
          lag(vaccination_id) OVER w AS previous_id, lag(vaccination_date) OVER w AS prev_date
        FROM ep_cur WHERE vaccination_date IS NOT NULL
        WINDOW w AS (PARTITION BY person_id, vaccine_id ORDER BY vaccination_date, vaccination_id))
SELECT vaccination_id, person_id, vaccine_id, vaccination_date, previous_id,
       CAST(vaccination_date - prev_date AS INTEGER) AS days_since
FROM o WHERE previous_id IS NOT NULL
