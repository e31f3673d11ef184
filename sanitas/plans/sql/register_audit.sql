SELECT 'person' AS table_name, 'pk:person.person_id' AS constraint_name,
  (SELECT coalesce(sum(n), 0) FROM (SELECT person_id, count(*) n FROM air_person GROUP BY 1) WHERE person_id IS NULL OR n > 1) AS n_violations
UNION ALL SELECT 'vaccine', 'pk:vaccine.vaccine_id',
  (SELECT coalesce(sum(n), 0) FROM (SELECT vaccine_id, count(*) n FROM air_vaccine GROUP BY 1) WHERE vaccine_id IS NULL OR n > 1)
UNION ALL SELECT 'episode', 'pk:episode.vaccination_id',
  (SELECT coalesce(sum(n), 0) FROM (SELECT vaccination_id, count(*) n FROM air_episode GROUP BY 1) WHERE vaccination_id IS NULL OR n > 1)
UNION ALL SELECT 'status', 'pk:status.status_id',
  (SELECT coalesce(sum(n), 0) FROM (SELECT status_id, count(*) n FROM air_status GROUP BY 1) WHERE status_id IS NULL OR n > 1)
UNION ALL SELECT 'episode', 'fk:episode.person_id->person.person_id',
  (SELECT count(*) FROM air_episode e WHERE person_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM air_person p WHERE p.person_id = e.person_id))
UNION ALL SELECT 'episode', 'fk:episode.vaccine_id->vaccine.vaccine_id',
  (SELECT count(*) FROM air_episode e WHERE vaccine_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM air_vaccine v WHERE v.vaccine_id = e.vaccine_id))
UNION ALL SELECT 'status', 'fk:status.vaccination_id->episode.vaccination_id',
  (SELECT count(*) FROM air_status s WHERE vaccination_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM air_episode e WHERE e.vaccination_id = s.vaccination_id))
UNION ALL SELECT 'person', 'nn:person.dob', (SELECT count(*) FROM air_person WHERE dob IS NULL)
UNION ALL SELECT 'episode', 'nn:episode.vaccination_date', (SELECT count(*) FROM air_episode WHERE vaccination_date IS NULL)
UNION ALL SELECT 'status', 'nn:status.date_given', (SELECT count(*) FROM air_status WHERE date_given IS NULL)
UNION ALL SELECT 'status', 'nn:status.vaccine_status', (SELECT count(*) FROM air_status WHERE vaccine_status IS NULL)
