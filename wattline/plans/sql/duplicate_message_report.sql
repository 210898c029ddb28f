SELECT "partition", decode("key") AS "key", lower(sha256("value")) AS value_sha256,
       count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset
FROM grid_log GROUP BY topic, "partition", "key", "value" HAVING count(*) > 1
