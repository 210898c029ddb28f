-- include: latest_per_key
WITH r AS (
  SELECT coalesce(s.kind, 'unknown') AS kind, l.perimetre,
         CAST(date_trunc('month', timezone('UTC', l.event_time)) AS DATE) AS month, l.consommation
  FROM latest_per_key l LEFT JOIN grid_series s ON s.perimetre = l.perimetre
)
SELECT kind, perimetre, month, 0 AS level, sum(consommation)::BIGINT AS demand_sum, count(*) AS "rows" FROM r GROUP BY 1, 2, 3
UNION ALL SELECT kind, NULL, month, 1, sum(consommation)::BIGINT, count(*) FROM r GROUP BY kind, month
UNION ALL SELECT NULL, NULL, month, 2, sum(consommation)::BIGINT, count(*) FROM r GROUP BY month
UNION ALL SELECT NULL, NULL, NULL, 3, sum(consommation)::BIGINT, count(*) FROM r
