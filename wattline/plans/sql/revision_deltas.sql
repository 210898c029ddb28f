-- include: decoded_log
WITH r AS (
  SELECT perimetre, event_time, "timestamp", "partition", "offset", consommation,
         lag(consommation) OVER w AS previous, row_number() OVER w AS rn
  FROM decoded_log WHERE reason IS NULL
  WINDOW w AS (PARTITION BY perimetre, event_time ORDER BY "timestamp", "partition", "offset")
)
SELECT perimetre, event_time, "timestamp" AS seq_ts, "partition" AS seq_partition, "offset" AS seq_offset,
       previous, consommation AS "current", consommation - previous AS delta
FROM r WHERE rn > 1 AND previous IS DISTINCT FROM consommation
