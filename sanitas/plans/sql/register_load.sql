SELECT 'person' AS table_name, count(*) AS rows_written, CAST(NULL AS BIGINT) AS partitions FROM air_person
UNION ALL SELECT 'vaccine', count(*), NULL FROM air_vaccine
UNION ALL SELECT 'episode', count(*), count(DISTINCT vaccination_date) + max(CASE WHEN vaccination_date IS NULL THEN 1 ELSE 0 END) FROM air_episode
UNION ALL SELECT 'status', count(*), count(DISTINCT date_given) + max(CASE WHEN date_given IS NULL THEN 1 ELSE 0 END) FROM air_status
