-- include: decoded_log
SELECT d.topic, d."partition", d."offset", d.perimetre, d.event_time,
       timezone(coalesce(s.time_zone, 'Europe/Paris'), d.event_time) AS local_time
FROM decoded_log d LEFT JOIN grid_series s ON s.perimetre = d.perimetre
WHERE d.reason IS NULL
