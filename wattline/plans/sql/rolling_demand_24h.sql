-- include: latest_per_key
SELECT perimetre, event_time,
  CASE WHEN count(consommation) OVER w > 0 THEN sum(consommation) OVER w / count(consommation) OVER w END AS avg_24h,
  count(consommation) OVER w AS "values"
FROM latest_per_key
WINDOW w AS (PARTITION BY perimetre ORDER BY event_time RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING AND CURRENT ROW)
