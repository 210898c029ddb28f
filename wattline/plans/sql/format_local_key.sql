-- include: latest_per_key
SELECT l.perimetre, l.event_time,
  strftime(timezone(coalesce(s.time_zone, 'Europe/Paris'), l.event_time), '%Y-%m-%dT%H:%M:%S') AS label
FROM latest_per_key l LEFT JOIN grid_series s ON s.perimetre = l.perimetre
