-- with: _register_current
, people AS (
  SELECT person_id, postcode, CAST(floor(year(dob) / 10) * 10 AS INTEGER) AS decade, gender
  FROM pe_cur WHERE person_id IN (SELECT person_id FROM ep_cur)
),
l1 AS (SELECT *, count(*) OVER (PARTITION BY postcode, decade, gender) AS n FROM people),
l2 AS (
  SELECT person_id, postcode[1:1] AS postcode, decade, gender, count(*) OVER (PARTITION BY postcode[1:1], decade, gender) AS n
  FROM l1 WHERE n < 10
),
l3 AS (SELECT person_id, decade, count(*) OVER (PARTITION BY decade) AS n FROM l2 WHERE n < 10),
described AS (
  SELECT person_id, 1 AS level, postcode, decade, gender, n FROM l1 WHERE n >= 10
  UNION ALL SELECT person_id, 2, postcode, decade, gender, n FROM l2 WHERE n >= 10
  UNION ALL SELECT person_id, 3, NULL, decade, NULL, n FROM l3 WHERE n >= 10
)
SELECT level, postcode, decade AS birth_decade, gender, n AS people, vaccine_id,
  CAST(date_trunc('month', vaccination_date) AS DATE) AS month
FROM ep_cur JOIN described USING (person_id)
