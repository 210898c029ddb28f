-- include: decoded_log
SELECT perimetre, event_time, list_sort(list_distinct(list(date_heure))) AS labels, count(*) AS messages
FROM decoded_log WHERE reason IS NULL
GROUP BY 1, 2 HAVING count(DISTINCT date_heure) > 1
