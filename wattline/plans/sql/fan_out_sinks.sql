-- include: decoded_log
SELECT 'state' AS sink, count(DISTINCT (perimetre, event_time)) AS "rows" FROM decoded_log WHERE reason IS NULL
UNION ALL SELECT 'index', count(DISTINCT (perimetre, event_time)) FROM decoded_log WHERE reason IS NULL
UNION ALL SELECT 'quarantine', count(*) FROM decoded_log WHERE reason IS NOT NULL
