SELECT topic, "partition", "offset", "timestamp", epoch_us(m) - epoch_us("timestamp") AS behind_us FROM (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM grid_log
) WHERE "timestamp" < m
