-- include: latest_per_key
WITH v AS (
  SELECT perimetre, CAST(timezone('UTC', event_time) AS DATE) AS day,
    coalesce(sum(nucleaire), 0)::BIGINT AS nucleaire, coalesce(sum(charbon), 0)::BIGINT AS charbon,
    coalesce(sum(solaire), 0)::BIGINT AS solaire,
    coalesce(sum((CASE WHEN regexp_full_match(trim(eolien_terrestre, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(eolien_terrestre, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(trim(eolien_terrestre, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) AS INTEGER) END)), 0)::BIGINT AS eolien_terrestre,
    coalesce(sum((CASE WHEN regexp_full_match(trim(eolien_offshore, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(eolien_offshore, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(trim(eolien_offshore, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) AS INTEGER) END)), 0)::BIGINT AS eolien_offshore,
    coalesce(sum(fioul_tac), 0)::BIGINT AS fioul_tac, coalesce(sum(fioul_cogen), 0)::BIGINT AS fioul_cogen,
    coalesce(sum(fioul_autres), 0)::BIGINT AS fioul_autres,
    coalesce(sum(gaz_tac), 0)::BIGINT AS gaz_tac, coalesce(sum(gaz_cogen), 0)::BIGINT AS gaz_cogen,
    coalesce(sum(gaz_ccg), 0)::BIGINT AS gaz_ccg, coalesce(sum(gaz_autres), 0)::BIGINT AS gaz_autres,
    coalesce(sum(hydraulique_fil_eau_eclusee), 0)::BIGINT AS hydraulique_fil_eau_eclusee,
    coalesce(sum(hydraulique_lacs), 0)::BIGINT AS hydraulique_lacs,
    coalesce(sum(hydraulique_step_turbinage), 0)::BIGINT AS hydraulique_step_turbinage,
    coalesce(sum(bioenergies_dechets), 0)::BIGINT AS bioenergies_dechets,
    coalesce(sum(bioenergies_biomasse), 0)::BIGINT AS bioenergies_biomasse,
    coalesce(sum(bioenergies_biogaz), 0)::BIGINT AS bioenergies_biogaz
  FROM latest_per_key GROUP BY 1, 2
), long AS (
  UNPIVOT v ON COLUMNS(* EXCLUDE (perimetre, day)) INTO NAME source VALUE production
)
SELECT perimetre, day,
  CASE WHEN source LIKE 'eolien%' THEN 'eolien' WHEN source LIKE 'fioul%' THEN 'fioul'
       WHEN source LIKE 'gaz%' THEN 'gaz' WHEN source LIKE 'hydraulique%' THEN 'hydraulique'
       WHEN source LIKE 'bioenergies%' THEN 'bioenergies' ELSE source END AS parent,
  source, production::BIGINT AS production,
  CASE WHEN sum(production) OVER (PARTITION BY perimetre, day) <> 0
       THEN production / sum(production) OVER (PARTITION BY perimetre, day) END AS share
FROM long
