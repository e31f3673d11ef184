-- with: _register_current
, f AS (SELECT e.vaccination_id, e.person_id, e.vaccine_id,
          e.person_id NOT IN (SELECT person_id FROM air_person) AS missing_person,
          e.vaccine_id NOT IN (SELECT vaccine_id FROM air_vaccine) AS missing_vaccine FROM ep_cur e)
SELECT * FROM f WHERE missing_person OR missing_vaccine
