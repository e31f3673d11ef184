-- with: _register_current
, latest AS (
  SELECT vaccination_id, vaccine_status FROM st_cur
  QUALIFY row_number() OVER (PARTITION BY vaccination_id ORDER BY extract_date DESC, status_id DESC) = 1
),
numbered AS (
  SELECT e.*, v.vaccine_name,
    row_number() OVER (PARTITION BY person_id ORDER BY vaccination_date NULLS LAST, vaccination_id) AS line
  FROM ep_cur e LEFT JOIN air_vaccine v USING (vaccine_id)
)
SELECT n.person_id, line, first_name, last_name, dob, n.vaccination_id, vaccination_date, vaccine_name,
  CASE WHEN vaccine_name IS NOT NULL THEN row_number() OVER (PARTITION BY n.person_id, vaccine_name ORDER BY line) END AS dose,
  vaccine_status AS status
FROM numbered n LEFT JOIN pe_cur p ON n.person_id = p.person_id LEFT JOIN latest s ON n.vaccination_id = s.vaccination_id
