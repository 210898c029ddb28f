-- Daily production per source and share of the day's eight-source total, per area.
-- include: latest_per_key
WITH sums AS (
  SELECT perimetre, CAST(timezone('UTC', event_time) AS DATE) AS day,
         coalesce(sum(fioul), 0)::BIGINT AS fioul, coalesce(sum(charbon), 0)::BIGINT AS charbon,
         coalesce(sum(gaz), 0)::BIGINT AS gaz, coalesce(sum(nucleaire), 0)::BIGINT AS nucleaire,
         coalesce(sum(eolien), 0)::BIGINT AS eolien, coalesce(sum(solaire), 0)::BIGINT AS solaire,
         coalesce(sum(hydraulique), 0)::BIGINT AS hydraulique, coalesce(sum(bioenergies), 0)::BIGINT AS bioenergies
  FROM latest_per_key GROUP BY 1, 2
), long AS (
  UNPIVOT sums ON fioul, charbon, gaz, nucleaire, eolien, solaire, hydraulique, bioenergies
  INTO NAME source VALUE production
)
SELECT perimetre, day, source, production::BIGINT AS production,
       CASE WHEN sum(production) OVER (PARTITION BY perimetre, day) <> 0
            THEN production / sum(production) OVER (PARTITION BY perimetre, day) END AS share
FROM long
