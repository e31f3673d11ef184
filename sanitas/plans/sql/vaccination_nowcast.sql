WITH known AS (SELECT * FROM air_episode WHERE extract_date <= DATE '2023-06-30'),
cur AS (
  SELECT vaccination_id, vaccination_date, min(extract_date) OVER (PARTITION BY vaccination_id) AS first_extract
  FROM known QUALIFY row_number() OVER (PARTITION BY vaccination_id ORDER BY extract_date DESC, person_id DESC NULLS LAST,
    vaccine_id DESC NULLS LAST, vaccination_date DESC NULLS LAST, site DESC NULLS LAST, provider DESC NULLS LAST,
    lot_number DESC NULLS LAST) = 1
),
counted AS (
  SELECT vaccination_date AS d, first_extract - vaccination_date AS delay, DATE '2023-06-30' - vaccination_date AS age, count(*) AS n
  FROM cur WHERE first_extract >= vaccination_date GROUP BY ALL
),
hazard AS (
  SELECT k, coalesce(sum(n) FILTER (delay = k), 0) / sum(n) AS h
  FROM (SELECT DISTINCT delay AS k FROM counted WHERE delay >= 1), counted WHERE age >= k AND delay <= k GROUP BY k
),
reported AS (SELECT d, age, CAST(sum(n) AS BIGINT) AS reported FROM counted GROUP BY ALL),
complete AS (
  SELECT d, reported, coalesce(product(1 - h), 1) AS completeness FROM reported LEFT JOIN hazard ON k > age GROUP BY d, reported
)
SELECT d AS vaccination_date, reported, completeness, CASE WHEN completeness > 0 THEN reported / completeness END AS expected
FROM complete
