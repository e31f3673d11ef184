-- with: _register_current
, early AS (SELECT * FROM air_episode WHERE extract_date <= DATE '2022-06-30')
SELECT vaccination_id, person_id, vaccine_id, vaccination_date, site, provider, lot_number, extract_date FROM (
  SELECT *, row_number() OVER (PARTITION BY vaccination_id ORDER BY extract_date DESC, person_id DESC NULLS LAST,
    vaccine_id DESC NULLS LAST, vaccination_date DESC NULLS LAST, site DESC NULLS LAST, provider DESC NULLS LAST,
    lot_number DESC NULLS LAST) AS rn FROM early) WHERE rn = 1
