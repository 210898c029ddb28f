-- include: decoded_log
SELECT topic, "partition", "offset", perimetre, event_time,
       row_number() OVER (ORDER BY event_time, perimetre, "timestamp", "partition", "offset", topic) AS position
FROM decoded_log WHERE reason IS NULL
