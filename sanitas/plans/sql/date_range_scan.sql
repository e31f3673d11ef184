SELECT vaccination_id, person_id, vaccine_id, vaccination_date, site, provider, lot_number, extract_date
FROM air_episode WHERE vaccination_date BETWEEN DATE '2021-03-01' AND DATE '2021-03-31'
