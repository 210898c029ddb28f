-- include: decoded_log
SELECT topic, "partition", "offset",
       CASE WHEN reason IS NULL THEN 'valid' ELSE 'rejected' END AS status,
       reason
FROM decoded_log
