-- include: decoded_log
SELECT topic, "partition", "offset", perimetre, event_time FROM decoded_log
WHERE reason IS NULL AND event_time > TIMESTAMPTZ '2024-03-31 01:00:00+00' AND event_time <= TIMESTAMPTZ '2024-03-31 02:00:00+00'
