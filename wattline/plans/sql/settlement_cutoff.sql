SELECT r.request_id, r.perimetre, r.fetched_at,
  timezone('UTC', timezone('UTC', r.fetched_at)
     - (timezone(coalesce(s.time_zone, 'Europe/Paris'), r.fetched_at) - date_trunc('hour', timezone(coalesce(s.time_zone, 'Europe/Paris'), r.fetched_at)))
     - INTERVAL 1 HOUR) AS cutoff
FROM grid_responses r LEFT JOIN grid_series s ON s.perimetre = r.perimetre
