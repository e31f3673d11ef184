-- with: _register_current
, s AS (SELECT site, count(*) AS episodes, count(DISTINCT person_id) AS people FROM ep_cur WHERE site IS NOT NULL GROUP BY 1),
r AS (SELECT *, CAST(rank() OVER (ORDER BY episodes DESC) AS INTEGER) AS rank FROM s)
SELECT site, episodes, people, rank FROM r WHERE rank <= 20
