-- include: latest_per_key
SELECT l.perimetre, CAST(hour(timezone(coalesce(s.time_zone, 'Europe/Paris'), l.event_time)) AS INTEGER) AS local_hour,
  count(*) AS readings, avg(taux_co2) AS avg_co2, min(taux_co2) AS min_co2, max(taux_co2) AS max_co2
FROM latest_per_key l LEFT JOIN grid_series s ON s.perimetre = l.perimetre
WHERE taux_co2 IS NOT NULL
GROUP BY 1, 2
