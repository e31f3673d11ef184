WITH daily AS (
  SELECT *, row_number() OVER (PARTITION BY person_id, extract_date ORDER BY first_name DESC NULLS LAST,
    last_name DESC NULLS LAST, dob DESC NULLS LAST, gender DESC NULLS LAST, postcode DESC NULLS LAST,
    phone DESC NULLS LAST, email DESC NULLS LAST) AS rn
  FROM air_person
),
compared AS (
  SELECT *, row_number() OVER w AS nth, lag(first_name) OVER w AS a, lag(last_name) OVER w AS b, lag(dob) OVER w AS c,
    lag(gender) OVER w AS d, lag(postcode) OVER w AS e, lag(phone) OVER w AS f, lag(email) OVER w AS g
  FROM daily WHERE rn = 1 WINDOW w AS (PARTITION BY person_id ORDER BY extract_date NULLS FIRST)
)
SELECT person_id, first_name, last_name, dob, gender, postcode, phone, email, extract_date AS valid_from,
  lead(extract_date) OVER (PARTITION BY person_id ORDER BY extract_date NULLS FIRST) AS valid_to
FROM compared
WHERE nth = 1 OR first_name IS DISTINCT FROM a OR last_name IS DISTINCT FROM b OR dob IS DISTINCT FROM c
  OR gender IS DISTINCT FROM d OR postcode IS DISTINCT FROM e OR phone IS DISTINCT FROM f OR email IS DISTINCT FROM g
