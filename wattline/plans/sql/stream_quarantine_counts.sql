-- include: decoded_log
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, reason, count(*) AS messages
FROM decoded_log WHERE reason IS NOT NULL GROUP BY 1, 2
