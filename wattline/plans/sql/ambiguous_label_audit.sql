-- include: decoded_log
WITH r AS (
  SELECT d.perimetre, d.date_heure, coalesce(s.time_zone, 'Europe/Paris') AS zone,
         try_strptime(d.date_heure, '%Y-%m-%dT%H:%M:%S') AS wall
  FROM decoded_log d LEFT JOIN grid_series s ON s.perimetre = d.perimetre
  WHERE d.reason IS NULL AND NOT regexp_matches(d.date_heure, '[+-][0-9]{2}:[0-9]{2}$')
)
SELECT perimetre, date_heure, count(*) AS messages FROM r
WHERE timezone(zone, timezone('UTC', timezone('UTC', timezone(zone, wall)) - INTERVAL 1 HOUR)) = wall
   OR timezone(zone, timezone('UTC', timezone('UTC', timezone(zone, wall)) + INTERVAL 1 HOUR)) = wall
GROUP BY 1, 2
