SELECT vaccination_id, count(*) AS n_rows, count(DISTINCT status_id) AS n_statuses,
  first(vaccine_status ORDER BY extract_date NULLS FIRST, status_id NULLS FIRST, vaccine_status NULLS FIRST) AS first_status,
  last(vaccine_status ORDER BY extract_date NULLS FIRST, status_id NULLS FIRST, vaccine_status NULLS FIRST) AS last_status,
  count(*) FILTER (WHERE lower(trim(vaccine_status)) = 'completed') > 0 AS completed,
  coalesce(max(extract_date) FILTER (WHERE lower(trim(vaccine_status)) <> 'completed')
           > min(extract_date) FILTER (WHERE lower(trim(vaccine_status)) = 'completed'), false) AS regressed
FROM air_status GROUP BY vaccination_id
