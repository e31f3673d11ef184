SELECT 'person' AS table_name, person_id AS key_value, count(*) AS n_rows,
       count(DISTINCT (first_name, last_name, dob, gender, postcode, phone, email)) AS n_versions,
       count(DISTINCT extract_date) AS n_extracts
FROM air_person GROUP BY person_id HAVING count(*) > 1
UNION ALL
SELECT 'vaccine', vaccine_id, count(*), count(DISTINCT (vaccine_name, manufacturer)), NULL
FROM air_vaccine GROUP BY vaccine_id HAVING count(*) > 1
UNION ALL
SELECT 'episode', vaccination_id, count(*),
       count(DISTINCT (person_id, vaccine_id, vaccination_date, site, provider, lot_number)), count(DISTINCT extract_date)
FROM air_episode GROUP BY vaccination_id HAVING count(*) > 1
UNION ALL
SELECT 'status', status_id, count(*), count(DISTINCT (vaccination_id, vaccine_status, date_given)), count(DISTINCT extract_date)
FROM air_status GROUP BY status_id HAVING count(*) > 1
