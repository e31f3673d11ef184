-- Per calendar year of extracts: the tables as they stood at its end.
WITH years AS (
  SELECT DISTINCT year(extract_date) AS y FROM (
    SELECT extract_date FROM air_person UNION ALL SELECT extract_date FROM air_episode UNION ALL SELECT extract_date FROM air_status)
  WHERE extract_date IS NOT NULL
),
pe AS (SELECT DISTINCT y, person_id FROM years JOIN air_person ON year(extract_date) <= y),
ep AS (
  SELECT y, vaccination_id, person_id FROM (
    SELECT y, e.*, row_number() OVER (PARTITION BY y, vaccination_id ORDER BY extract_date DESC, person_id DESC NULLS LAST,
      vaccine_id DESC NULLS LAST, vaccination_date DESC NULLS LAST, site DESC NULLS LAST, provider DESC NULLS LAST,
      lot_number DESC NULLS LAST) AS rn
    FROM years JOIN air_episode e ON year(extract_date) <= y) WHERE rn = 1
),
st AS (
  SELECT y, status_id, vaccination_id FROM (
    SELECT y, s.*, row_number() OVER (PARTITION BY y, status_id ORDER BY extract_date DESC, vaccination_id DESC NULLS LAST,
      vaccine_status DESC NULLS LAST, date_given DESC NULLS LAST) AS rn
    FROM years JOIN air_status s ON year(extract_date) <= y) WHERE rn = 1
)
SELECT CAST(y AS INTEGER) AS version, 'person' AS table_name, (SELECT count(*) FROM pe WHERE pe.y = years.y) AS n_rows, CAST(NULL AS BIGINT) AS unmatched FROM years
UNION ALL SELECT y, 'vaccine', (SELECT count(*) FROM air_vaccine), NULL FROM years
UNION ALL SELECT y, 'episode', (SELECT count(*) FROM ep WHERE ep.y = years.y),
  (SELECT count(*) FROM ep WHERE ep.y = years.y AND person_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pe WHERE pe.y = ep.y AND pe.person_id = ep.person_id)) FROM years
UNION ALL SELECT y, 'status', (SELECT count(*) FROM st WHERE st.y = years.y),
  (SELECT count(*) FROM st WHERE st.y = years.y AND vaccination_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ep WHERE ep.y = st.y AND ep.vaccination_id = st.vaccination_id)) FROM years
