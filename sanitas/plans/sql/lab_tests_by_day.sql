-- with: _lab_feed
SELECT collection_date, state, testType, count(*) AS tests, count(covid19) AS covid19_readings,
  count(rsv) AS rsv_readings, count(influenzaAB) AS flu_readings FROM results GROUP BY 1, 2, 3
