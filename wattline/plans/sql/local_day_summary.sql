-- include: latest_per_key
WITH r AS (
  SELECT l.perimetre, coalesce(s.time_zone, 'Europe/Paris') AS zone, coalesce(s.step_minutes, 15) AS step,
         CAST(timezone(coalesce(s.time_zone, 'Europe/Paris'), l.event_time) AS DATE) AS local_day, l.consommation
  FROM latest_per_key l LEFT JOIN grid_series s ON s.perimetre = l.perimetre
)
SELECT perimetre, local_day, count(*) AS present,
  CAST((epoch(timezone(zone, CAST(local_day + 1 AS TIMESTAMP))) - epoch(timezone(zone, CAST(local_day AS TIMESTAMP)))) / 60 AS BIGINT) // step AS expected,
  sum(consommation) * step / 60.0 AS energy_mwh
FROM r GROUP BY perimetre, local_day, zone, step
