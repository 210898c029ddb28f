-- include: latest_per_key
WITH inst AS (
  SELECT DISTINCT perimetre,
    CASE WHEN regexp_full_match(date_heure, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
         THEN try_strptime(replace(date_heure, 'T', ' '), '%Y-%m-%d %H:%M:%S%z') END AS t
  FROM grid_export
)
SELECT i.perimetre, count(*) AS exported, count(l.perimetre) AS in_state, count(*) - count(l.perimetre) AS missing
FROM inst i LEFT JOIN latest_per_key l ON l.perimetre = i.perimetre AND l.event_time = i.t
WHERE i.t <= TIMESTAMPTZ '2024-09-15 09:00:00+00:00'
GROUP BY i.perimetre
