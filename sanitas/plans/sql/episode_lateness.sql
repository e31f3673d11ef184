-- with: _register_current
, r AS (SELECT * FROM air_episode WHERE vaccination_date IS NOT NULL),
pe AS (SELECT extract_date, count(*) AS rows, count(*) FILTER (WHERE extract_date - vaccination_date > 2) AS late_rows,
              CAST(max(extract_date - vaccination_date) AS INTEGER) AS max_lag FROM r GROUP BY 1),
t AS (SELECT DISTINCT extract_date, vaccination_date FROM r),
sh AS (SELECT vaccination_date, count(*) AS n FROM t GROUP BY 1),
pt AS (SELECT t.extract_date, count(*) AS partitions_touched, count(*) FILTER (WHERE sh.n > 1) AS partitions_shared
       FROM t JOIN sh USING (vaccination_date) GROUP BY 1)
SELECT pe.extract_date, CAST(rows AS BIGINT) rows, CAST(late_rows AS BIGINT) late_rows, max_lag,
       CAST(partitions_touched AS BIGINT) partitions_touched, CAST(partitions_shared AS BIGINT) partitions_shared
FROM pe JOIN pt USING (extract_date)
