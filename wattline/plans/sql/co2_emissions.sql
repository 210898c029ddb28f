-- include: latest_per_key
SELECT l.perimetre, CAST(timezone('UTC', l.event_time) AS DATE) AS day,
  avg(taux_co2) AS avg_co2, min(taux_co2) AS min_co2, max(taux_co2) AS max_co2,
  sum(CASE WHEN taux_co2 IS NOT NULL THEN taux_co2::DOUBLE *
        (coalesce(fioul,0)::BIGINT + coalesce(charbon,0) + coalesce(gaz,0) + coalesce(nucleaire,0) + coalesce(eolien,0)
         + coalesce(solaire,0) + coalesce(hydraulique,0) + coalesce(bioenergies,0))
        * coalesce(s.step_minutes, 15) / 60.0 / 1000.0 END) AS tonnes
FROM latest_per_key l LEFT JOIN grid_series s ON s.perimetre = l.perimetre
GROUP BY 1, 2 HAVING count(taux_co2) > 0
