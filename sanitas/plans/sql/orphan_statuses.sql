-- with: _register_current
SELECT s.* FROM air_status s WHERE NOT EXISTS (SELECT 1 FROM air_episode e WHERE e.vaccination_id = s.vaccination_id)
