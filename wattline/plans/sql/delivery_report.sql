SELECT producer, topic, CASE WHEN error IS NULL THEN "partition" END AS "partition", error, count(*) AS outcomes
FROM (SELECT DISTINCT * FROM grid_deliveries) GROUP BY 1, 2, 3, 4
