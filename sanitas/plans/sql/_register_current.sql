-- Shared CTEs: the current (newest-extract) version of each register key.
WITH ep_cur AS (
  SELECT vaccination_id, person_id, vaccine_id, vaccination_date, site, provider, lot_number, extract_date FROM (
    SELECT *, row_number() OVER (PARTITION BY vaccination_id ORDER BY extract_date DESC, person_id DESC NULLS LAST,
      vaccine_id DESC NULLS LAST, vaccination_date DESC NULLS LAST, site DESC NULLS LAST, provider DESC NULLS LAST,
      lot_number DESC NULLS LAST) AS rn
    FROM air_episode) WHERE rn = 1
),
st_cur AS (
  SELECT status_id, vaccination_id, vaccine_status, date_given, extract_date FROM (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY extract_date DESC, vaccination_id DESC NULLS LAST,
      vaccine_status DESC NULLS LAST, date_given DESC NULLS LAST) AS rn
    FROM air_status) WHERE rn = 1
),
pe_cur AS (
  SELECT person_id, first_name, last_name, dob, gender, postcode, phone, email, extract_date FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY extract_date DESC, first_name DESC NULLS LAST,
      last_name DESC NULLS LAST, dob DESC NULLS LAST, gender DESC NULLS LAST, postcode DESC NULLS LAST,
      phone DESC NULLS LAST, email DESC NULLS LAST) AS rn
    FROM air_person) WHERE rn = 1
)
