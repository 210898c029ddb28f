-- include: decoded_log
SELECT topic, "partition", "offset", perimetre, date_heure, event_time FROM decoded_log WHERE reason IS NULL
