-- with: _register_current
, owner AS (SELECT vaccination_date, max(extract_date) AS owner FROM air_episode GROUP BY 1)
SELECT e.* FROM air_episode e JOIN owner o
  ON e.vaccination_date IS NOT DISTINCT FROM o.vaccination_date AND e.extract_date = o.owner
