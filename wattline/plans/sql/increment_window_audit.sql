WITH w AS (SELECT DISTINCT perimetre, window_start, window_end FROM grid_responses WHERE status = 200),
p AS (SELECT *, lag(window_end) OVER (PARTITION BY perimetre ORDER BY window_end, window_start) AS prev_end FROM w)
SELECT perimetre, prev_end AS gap_start, window_start AS gap_end,
       CAST(floor((epoch_us(window_start) - epoch_us(prev_end)) / 3600000000) AS BIGINT) AS missing_hours
FROM p WHERE prev_end IS NOT NULL AND window_start > prev_end
