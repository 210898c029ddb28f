-- include: decoded_log
SELECT topic, "partition", "offset", "timestamp", key_text AS "key", value_text AS "value", reason
FROM decoded_log WHERE reason IS NOT NULL
