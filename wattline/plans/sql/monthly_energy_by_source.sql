-- include: latest_per_key
WITH sums AS (
  SELECT l.perimetre, CAST(date_trunc('month', timezone('UTC', event_time)) AS DATE) AS month,
         coalesce(s.step_minutes, 15) / 60.0 AS h,
         coalesce(sum(fioul), 0) AS fioul, coalesce(sum(charbon), 0) AS charbon, coalesce(sum(gaz), 0) AS gaz,
         coalesce(sum(nucleaire), 0) AS nucleaire, coalesce(sum(eolien), 0) AS eolien, coalesce(sum(solaire), 0) AS solaire,
         coalesce(sum(hydraulique), 0) AS hydraulique, coalesce(sum(bioenergies), 0) AS bioenergies
  FROM latest_per_key l LEFT JOIN grid_series s ON s.perimetre = l.perimetre GROUP BY 1, 2, 3
), long AS (
  UNPIVOT sums ON fioul, charbon, gaz, nucleaire, eolien, solaire, hydraulique, bioenergies INTO NAME source VALUE mw
)
SELECT perimetre, month, source, mw * h AS energy_mwh FROM long
