SELECT *, CASE WHEN regexp_full_match(date_heure, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
               THEN try_strptime(replace(date_heure, 'T', ' '), '%Y-%m-%d %H:%M:%S%z') END AS instant
FROM grid_export
