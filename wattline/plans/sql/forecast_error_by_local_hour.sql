-- include: latest_per_key
SELECT l.perimetre, CAST(hour(timezone(coalesce(s.time_zone, 'Europe/Paris'), l.event_time)) AS INTEGER) AS local_hour,
  count(*) AS "rows",
  avg(abs(consommation::BIGINT - prevision_j1)) AS mae_j1,
  avg(CASE WHEN consommation > 0 THEN abs(consommation::BIGINT - prevision_j1) / consommation::DOUBLE END) AS mape_j1
FROM latest_per_key l LEFT JOIN grid_series s ON s.perimetre = l.perimetre
WHERE consommation IS NOT NULL AND prevision_j1 IS NOT NULL
GROUP BY 1, 2
