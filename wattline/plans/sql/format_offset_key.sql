-- include: latest_per_key
SELECT l.perimetre, l.event_time,
  strftime(timezone(coalesce(s.time_zone, 'Europe/Paris'), l.event_time), '%Y-%m-%d %H:%M:%S') ||
  CASE WHEN off < 0 THEN '-' ELSE '+' END || lpad(CAST(abs(off) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(abs(off) % 60 AS VARCHAR), 2, '0') AS label
FROM (SELECT l.*, CAST((epoch(timezone(coalesce(s.time_zone, 'Europe/Paris'), l.event_time)) - epoch(timezone('UTC', l.event_time))) // 60 AS BIGINT) AS off
      FROM latest_per_key l LEFT JOIN grid_series s ON s.perimetre = l.perimetre) l
LEFT JOIN grid_series s ON s.perimetre = l.perimetre
