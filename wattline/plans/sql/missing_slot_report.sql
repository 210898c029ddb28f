-- include: latest_per_key
WITH r AS (
  SELECT l.perimetre, l.event_time, coalesce(s.step_minutes, 15) AS step_m
  FROM latest_per_key l LEFT JOIN grid_series s ON s.perimetre = l.perimetre
), b AS (
  SELECT perimetre, min(event_time) AS first_time, max(event_time) AS last_time, any_value(step_m)::BIGINT AS step FROM r GROUP BY 1
)
SELECT b.perimetre, first_time, last_time,
  CAST((epoch_us(last_time) - epoch_us(first_time)) // (step * 60000000) + 1 AS BIGINT) AS expected,
  count(*) FILTER (WHERE (epoch_us(r.event_time) - epoch_us(first_time)) % (step * 60000000) = 0) AS present,
  CAST((epoch_us(last_time) - epoch_us(first_time)) // (step * 60000000) + 1 AS BIGINT)
    - count(*) FILTER (WHERE (epoch_us(r.event_time) - epoch_us(first_time)) % (step * 60000000) = 0) AS missing
FROM b JOIN r ON r.perimetre = b.perimetre
GROUP BY b.perimetre, first_time, last_time, step
