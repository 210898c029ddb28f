-- include: latest_per_key
SELECT perimetre, day, renewable, total, CASE WHEN total <> 0 THEN renewable / total END AS share FROM (
  SELECT perimetre, CAST(timezone('UTC', event_time) AS DATE) AS day,
    sum(coalesce(eolien,0)::BIGINT + coalesce(solaire,0) + coalesce(hydraulique,0) + coalesce(bioenergies,0))::BIGINT AS renewable,
    sum(coalesce(fioul,0)::BIGINT + coalesce(charbon,0) + coalesce(gaz,0) + coalesce(nucleaire,0) + coalesce(eolien,0)
        + coalesce(solaire,0) + coalesce(hydraulique,0) + coalesce(bioenergies,0))::BIGINT AS total
  FROM latest_per_key GROUP BY 1, 2)
