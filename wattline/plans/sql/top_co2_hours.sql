-- include: latest_per_key
SELECT perimetre, rank, event_time, taux_co2 FROM (
  SELECT perimetre, event_time, taux_co2,
         CAST(row_number() OVER (PARTITION BY perimetre ORDER BY taux_co2 DESC, event_time ASC) AS INTEGER) AS rank
  FROM latest_per_key WHERE taux_co2 IS NOT NULL
) WHERE rank <= 10
