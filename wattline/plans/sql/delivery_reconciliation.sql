WITH d AS (
  SELECT topic, "partition", "offset", min("key") AS "key" FROM grid_deliveries WHERE error IS NULL GROUP BY 1, 2, 3
), l AS (
  SELECT topic, "partition", "offset", any_value(decode("key")) AS log_key FROM grid_log GROUP BY 1, 2, 3
)
SELECT d.topic, d."partition", d."offset", d."key", l.topic IS NOT NULL AS found,
       coalesce(l.topic IS NOT NULL AND l.log_key = d."key", false) AS key_matches
FROM d LEFT JOIN l USING (topic, "partition", "offset")
