-- Export lines by first failing check: no_label, bad_number, repeated copies, ok.
-- include: export_instant
WITH g AS (
  SELECT perimetre, nature, date, heure, date_heure, consommation, prevision_j1, prevision_j, fioul, charbon, gaz, nucleaire, eolien, eolien_terrestre, eolien_offshore, solaire, hydraulique, pompage, bioenergies, ech_physiques, taux_co2, ech_comm_angleterre, ech_comm_espagne, ech_comm_italie, ech_comm_suisse, ech_comm_allemagne_belgique, fioul_tac, fioul_cogen, fioul_autres, gaz_tac, gaz_cogen, gaz_ccg, gaz_autres, hydraulique_fil_eau_eclusee, hydraulique_lacs, hydraulique_step_turbinage, bioenergies_dechets, bioenergies_biomasse, bioenergies_biogaz, stockage_batterie, destockage_batterie, any_value(instant) AS instant, count(*) AS n FROM export_instant GROUP BY ALL
), r AS (
  SELECT CASE WHEN date_heure IS NULL OR NOT regexp_full_match(date_heure, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}') OR instant IS NULL THEN 'no_label'
              WHEN coalesce((trim(consommation, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(consommation, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(consommation, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(prevision_j1, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(prevision_j1, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(prevision_j1, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(prevision_j, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(prevision_j, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(prevision_j, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(fioul, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(fioul, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(fioul, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(charbon, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(charbon, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(charbon, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(gaz, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(gaz, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(gaz, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(nucleaire, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(nucleaire, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(nucleaire, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(eolien, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(eolien, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(eolien, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(solaire, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(solaire, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(solaire, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(hydraulique, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(hydraulique, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(hydraulique, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(pompage, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(pompage, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(pompage, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(bioenergies, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(bioenergies, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(bioenergies, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(ech_physiques, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(ech_physiques, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(ech_physiques, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(taux_co2, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(taux_co2, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(taux_co2, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(ech_comm_angleterre, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(ech_comm_angleterre, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(ech_comm_angleterre, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(ech_comm_espagne, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(ech_comm_espagne, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(ech_comm_espagne, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(ech_comm_italie, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(ech_comm_italie, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(ech_comm_italie, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(fioul_tac, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(fioul_tac, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(fioul_tac, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(fioul_cogen, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(fioul_cogen, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(fioul_cogen, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(fioul_autres, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(fioul_autres, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(fioul_autres, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(gaz_tac, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(gaz_tac, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(gaz_tac, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(gaz_cogen, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(gaz_cogen, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(gaz_cogen, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(gaz_ccg, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(gaz_ccg, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(gaz_ccg, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(gaz_autres, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(gaz_autres, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(gaz_autres, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(hydraulique_fil_eau_eclusee, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(hydraulique_fil_eau_eclusee, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(hydraulique_fil_eau_eclusee, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(hydraulique_lacs, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(hydraulique_lacs, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(hydraulique_lacs, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(hydraulique_step_turbinage, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(hydraulique_step_turbinage, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(hydraulique_step_turbinage, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(bioenergies_dechets, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(bioenergies_dechets, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(bioenergies_dechets, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(bioenergies_biomasse, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(bioenergies_biomasse, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(bioenergies_biomasse, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)) OR (trim(bioenergies_biogaz, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT (regexp_full_match(trim(bioenergies_biogaz, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(bioenergies_biogaz, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647)), false) THEN 'bad_number' END AS first_reason, n
  FROM g
)
SELECT reason, sum(lines)::BIGINT AS lines FROM (
  SELECT first_reason AS reason, n AS lines FROM r WHERE first_reason IS NOT NULL
  UNION ALL SELECT 'ok', 1 FROM r WHERE first_reason IS NULL
  UNION ALL SELECT 'repeated', n - 1 FROM r WHERE first_reason IS NULL
) GROUP BY reason HAVING sum(lines) > 0
