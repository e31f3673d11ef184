-- with: _lab_flags
, span AS (SELECT date_diff('day', min(collection_date), max(collection_date)) + 1 AS t FROM flagged),
daily AS (SELECT postcode, pathogen, collection_date AS d, count(*) AS n FROM flags WHERE flag = 'Pos' GROUP BY ALL),
totals AS (SELECT postcode, pathogen, CAST(sum(n) AS BIGINT) AS total FROM daily GROUP BY ALL),
runs AS (
  SELECT a.postcode, a.pathogen, a.d AS first_day, b.d AS last_day, date_diff('day', a.d, b.d) + 1 AS w,
    CAST(sum(m.n) AS BIGINT) AS c
  FROM daily a
  JOIN daily b ON a.postcode IS NOT DISTINCT FROM b.postcode AND a.pathogen = b.pathogen AND b.d BETWEEN a.d AND a.d + 27
  JOIN daily m ON a.postcode IS NOT DISTINCT FROM m.postcode AND a.pathogen = m.pathogen AND m.d BETWEEN a.d AND b.d
  GROUP BY ALL
),
expectations AS (
  SELECT r.*, total, total * w / t AS e
  FROM runs r JOIN totals o ON r.postcode IS NOT DISTINCT FROM o.postcode AND r.pathogen = o.pathogen, span
),
scored AS (
  SELECT *, CASE WHEN c <= e THEN 0 WHEN c = total THEN c * ln(c / e)
    ELSE c * ln(c / e) + (total - c) * ln((total - c) / (total - e)) END AS score
  FROM expectations
)
SELECT postcode, pathogen, total, first_day, last_day, c AS positives, e AS expected, score FROM scored
QUALIFY row_number() OVER (PARTITION BY postcode, pathogen ORDER BY score DESC, w, first_day) = 1
