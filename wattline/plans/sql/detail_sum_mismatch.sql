-- include: latest_per_key
WITH c AS (
  SELECT perimetre, event_time, 'eolien' AS parent, eolien AS parent_value,
         (CASE WHEN regexp_full_match(trim(eolien_terrestre, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(eolien_terrestre, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(trim(eolien_terrestre, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) AS INTEGER) END)::BIGINT + (CASE WHEN regexp_full_match(trim(eolien_offshore, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(eolien_offshore, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(trim(eolien_offshore, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) AS INTEGER) END) AS detail_sum FROM latest_per_key
  UNION ALL SELECT perimetre, event_time, 'gaz', gaz, gaz_tac::BIGINT + gaz_cogen + gaz_ccg + gaz_autres FROM latest_per_key
  UNION ALL SELECT perimetre, event_time, 'fioul', fioul, fioul_tac::BIGINT + fioul_cogen + fioul_autres FROM latest_per_key
  UNION ALL SELECT perimetre, event_time, 'hydraulique', hydraulique,
         hydraulique_fil_eau_eclusee::BIGINT + hydraulique_lacs + hydraulique_step_turbinage FROM latest_per_key
  UNION ALL SELECT perimetre, event_time, 'bioenergies', bioenergies,
         bioenergies_dechets::BIGINT + bioenergies_biomasse + bioenergies_biogaz FROM latest_per_key
)
SELECT * FROM c WHERE parent_value IS NOT NULL AND detail_sum IS NOT NULL AND parent_value <> detail_sum
