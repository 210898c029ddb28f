-- include: decoded_log
SELECT perimetre,
  CASE WHEN d < 0 THEN 'early' WHEN d <= 3 * 3600000000 THEN 'le_3h' WHEN d <= 86400000000 THEN 'le_1d'
       WHEN d <= 7 * 86400000000 THEN 'le_7d' ELSE 'gt_7d' END AS bucket,
  count(*) AS messages
FROM (SELECT perimetre, epoch_us("timestamp") - epoch_us(event_time) AS d FROM decoded_log WHERE reason IS NULL)
GROUP BY 1, 2
