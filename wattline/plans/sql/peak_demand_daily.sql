-- include: latest_per_key
SELECT perimetre, day, peak_mw, peak_time FROM (
  SELECT perimetre, CAST(timezone('UTC', event_time) AS DATE) AS day, consommation AS peak_mw, event_time AS peak_time,
         row_number() OVER (PARTITION BY perimetre, CAST(timezone('UTC', event_time) AS DATE)
                            ORDER BY consommation DESC, event_time ASC) AS rn
  FROM latest_per_key WHERE consommation IS NOT NULL
) WHERE rn = 1
