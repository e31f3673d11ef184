WITH k AS (
  SELECT 'person' AS table_name, extract_date, person_id AS key, count(*) AS n FROM air_person GROUP BY 1, 2, 3
  UNION ALL SELECT 'episode', extract_date, vaccination_id, count(*) FROM air_episode GROUP BY 1, 2, 3
  UNION ALL SELECT 'status', extract_date, status_id, count(*) FROM air_status GROUP BY 1, 2, 3
), f AS (SELECT table_name, key, min(extract_date) AS first FROM k GROUP BY 1, 2)
SELECT k.table_name, k.extract_date, CAST(sum(n) AS BIGINT) AS rows, count(*) AS keys,
       count(*) FILTER (WHERE k.extract_date = f.first) AS new_keys,
       count(*) FILTER (WHERE k.extract_date > f.first) AS resent_keys
FROM k JOIN f USING (table_name, key) GROUP BY 1, 2
