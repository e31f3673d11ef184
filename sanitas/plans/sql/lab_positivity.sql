-- with: _lab_flags
SELECT CAST(date_trunc('week', collection_date) AS DATE) AS week, state, pathogen,
  count(*) FILTER (flag = 'Pos') AS positive, count(*) FILTER (flag = 'Neg') AS negative,
  count(*) FILTER (flag = 'Inv') AS invalid,
  count(*) FILTER (flag IS NULL OR flag NOT IN ('Pos', 'Neg', 'Inv')) AS unreported,
  count(*) FILTER (flag = 'Pos') / nullif(count(*) FILTER (flag IN ('Pos', 'Neg')), 0) AS positivity
FROM flags GROUP BY 1, 2, 3
