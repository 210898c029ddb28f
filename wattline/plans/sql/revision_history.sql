-- include: decoded_log
SELECT d.perimetre, d.event_time, count(*) AS messages, count(DISTINCT l."value") AS distinct_values,
       min(d."timestamp") AS first_ts, max(d."timestamp") AS last_ts,
       CAST(floor((epoch_us(min(d."timestamp")) - epoch_us(d.event_time)) / 1000000) AS BIGINT) AS first_delay_s
FROM decoded_log d JOIN grid_log l USING (topic, "partition", "offset")
WHERE d.reason IS NULL
GROUP BY 1, 2
