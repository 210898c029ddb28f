-- Every grid_log row decoded and checked: the record, its area and instant,
-- status ('valid' or 'rejected') and the first failing check as reason.
-- Bare NaN reads as null; bare Infinity becomes text that no number check accepts.
WITH src AS (
  SELECT topic, "partition", "offset", "timestamp",
         try(decode("key")) AS key_text,
         try(decode("value")) AS value_text
  FROM grid_log
), prep AS (
  SELECT *,
    regexp_replace(regexp_replace(value_text, '(:\s*)NaN(\s*[,}])', '\1null\2', 'g'),
                   '(:\s*)(-?Infinity)(\s*[,}])', '\1"#\2"\3', 'g') AS j
  FROM src
), obj AS (
  SELECT *,
    coalesce(try(json_valid(j)), false) AND coalesce(try(json_type(j)) = 'OBJECT', false) AS is_obj
  FROM prep
), members AS (
  SELECT o.*, coalesce(s.time_zone, 'Europe/Paris') AS zone,
    CASE WHEN strpos(key_text, '|') > 0 THEN split_part(key_text, '|', 1) END AS perimetre,
    CASE WHEN is_obj THEN try(json_keys(j)) END AS names,
    CASE WHEN is_obj THEN try(json_type(j, '$.date_heure')) END AS t_date_heure,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.date_heure')) END AS s_date_heure,
    CASE WHEN is_obj THEN try(json_type(j, '$.consommation')) END AS t_consommation,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.consommation')) END AS s_consommation,
    CASE WHEN is_obj THEN try(json_type(j, '$.prevision_j1')) END AS t_prevision_j1,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.prevision_j1')) END AS s_prevision_j1,
    CASE WHEN is_obj THEN try(json_type(j, '$.prevision_j')) END AS t_prevision_j,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.prevision_j')) END AS s_prevision_j,
    CASE WHEN is_obj THEN try(json_type(j, '$.fioul')) END AS t_fioul,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.fioul')) END AS s_fioul,
    CASE WHEN is_obj THEN try(json_type(j, '$.charbon')) END AS t_charbon,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.charbon')) END AS s_charbon,
    CASE WHEN is_obj THEN try(json_type(j, '$.gaz')) END AS t_gaz,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.gaz')) END AS s_gaz,
    CASE WHEN is_obj THEN try(json_type(j, '$.nucleaire')) END AS t_nucleaire,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.nucleaire')) END AS s_nucleaire,
    CASE WHEN is_obj THEN try(json_type(j, '$.eolien')) END AS t_eolien,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.eolien')) END AS s_eolien,
    CASE WHEN is_obj THEN try(json_type(j, '$.eolien_terrestre')) END AS t_eolien_terrestre,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.eolien_terrestre')) END AS s_eolien_terrestre,
    CASE WHEN is_obj THEN try(json_type(j, '$.eolien_offshore')) END AS t_eolien_offshore,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.eolien_offshore')) END AS s_eolien_offshore,
    CASE WHEN is_obj THEN try(json_type(j, '$.solaire')) END AS t_solaire,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.solaire')) END AS s_solaire,
    CASE WHEN is_obj THEN try(json_type(j, '$.hydraulique')) END AS t_hydraulique,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.hydraulique')) END AS s_hydraulique,
    CASE WHEN is_obj THEN try(json_type(j, '$.pompage')) END AS t_pompage,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.pompage')) END AS s_pompage,
    CASE WHEN is_obj THEN try(json_type(j, '$.bioenergies')) END AS t_bioenergies,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.bioenergies')) END AS s_bioenergies,
    CASE WHEN is_obj THEN try(json_type(j, '$.ech_physiques')) END AS t_ech_physiques,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.ech_physiques')) END AS s_ech_physiques,
    CASE WHEN is_obj THEN try(json_type(j, '$.taux_co2')) END AS t_taux_co2,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.taux_co2')) END AS s_taux_co2,
    CASE WHEN is_obj THEN try(json_type(j, '$.ech_comm_angleterre')) END AS t_ech_comm_angleterre,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.ech_comm_angleterre')) END AS s_ech_comm_angleterre,
    CASE WHEN is_obj THEN try(json_type(j, '$.ech_comm_espagne')) END AS t_ech_comm_espagne,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.ech_comm_espagne')) END AS s_ech_comm_espagne,
    CASE WHEN is_obj THEN try(json_type(j, '$.ech_comm_italie')) END AS t_ech_comm_italie,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.ech_comm_italie')) END AS s_ech_comm_italie,
    CASE WHEN is_obj THEN try(json_type(j, '$.ech_comm_suisse')) END AS t_ech_comm_suisse,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.ech_comm_suisse')) END AS s_ech_comm_suisse,
    CASE WHEN is_obj THEN try(json_type(j, '$.ech_comm_allemagne_belgique')) END AS t_ech_comm_allemagne_belgique,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.ech_comm_allemagne_belgique')) END AS s_ech_comm_allemagne_belgique,
    CASE WHEN is_obj THEN try(json_type(j, '$.fioul_tac')) END AS t_fioul_tac,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.fioul_tac')) END AS s_fioul_tac,
    CASE WHEN is_obj THEN try(json_type(j, '$.fioul_cogen')) END AS t_fioul_cogen,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.fioul_cogen')) END AS s_fioul_cogen,
    CASE WHEN is_obj THEN try(json_type(j, '$.fioul_autres')) END AS t_fioul_autres,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.fioul_autres')) END AS s_fioul_autres,
    CASE WHEN is_obj THEN try(json_type(j, '$.gaz_tac')) END AS t_gaz_tac,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.gaz_tac')) END AS s_gaz_tac,
    CASE WHEN is_obj THEN try(json_type(j, '$.gaz_cogen')) END AS t_gaz_cogen,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.gaz_cogen')) END AS s_gaz_cogen,
    CASE WHEN is_obj THEN try(json_type(j, '$.gaz_ccg')) END AS t_gaz_ccg,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.gaz_ccg')) END AS s_gaz_ccg,
    CASE WHEN is_obj THEN try(json_type(j, '$.gaz_autres')) END AS t_gaz_autres,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.gaz_autres')) END AS s_gaz_autres,
    CASE WHEN is_obj THEN try(json_type(j, '$.hydraulique_fil_eau_eclusee')) END AS t_hydraulique_fil_eau_eclusee,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.hydraulique_fil_eau_eclusee')) END AS s_hydraulique_fil_eau_eclusee,
    CASE WHEN is_obj THEN try(json_type(j, '$.hydraulique_lacs')) END AS t_hydraulique_lacs,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.hydraulique_lacs')) END AS s_hydraulique_lacs,
    CASE WHEN is_obj THEN try(json_type(j, '$.hydraulique_step_turbinage')) END AS t_hydraulique_step_turbinage,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.hydraulique_step_turbinage')) END AS s_hydraulique_step_turbinage,
    CASE WHEN is_obj THEN try(json_type(j, '$.bioenergies_dechets')) END AS t_bioenergies_dechets,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.bioenergies_dechets')) END AS s_bioenergies_dechets,
    CASE WHEN is_obj THEN try(json_type(j, '$.bioenergies_biomasse')) END AS t_bioenergies_biomasse,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.bioenergies_biomasse')) END AS s_bioenergies_biomasse,
    CASE WHEN is_obj THEN try(json_type(j, '$.bioenergies_biogaz')) END AS t_bioenergies_biogaz,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.bioenergies_biogaz')) END AS s_bioenergies_biogaz,
    CASE WHEN is_obj THEN try(json_type(j, '$.stockage_batterie')) END AS t_stockage_batterie,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.stockage_batterie')) END AS s_stockage_batterie,
    CASE WHEN is_obj THEN try(json_type(j, '$.destockage_batterie')) END AS t_destockage_batterie,
    CASE WHEN is_obj THEN try(json_extract_string(j, '$.destockage_batterie')) END AS s_destockage_batterie
  FROM obj o
  LEFT JOIN grid_series s ON s.perimetre = (CASE WHEN strpos(o.key_text, '|') > 0 THEN split_part(o.key_text, '|', 1) END)
), texts AS (
  SELECT *,
    CASE WHEN t_consommation = 'VARCHAR' THEN trim(s_consommation, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_consommation IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_consommation END AS n_consommation,
    CASE WHEN t_prevision_j1 = 'VARCHAR' THEN trim(s_prevision_j1, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_prevision_j1 IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_prevision_j1 END AS n_prevision_j1,
    CASE WHEN t_prevision_j = 'VARCHAR' THEN trim(s_prevision_j, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_prevision_j IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_prevision_j END AS n_prevision_j,
    CASE WHEN t_fioul = 'VARCHAR' THEN trim(s_fioul, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_fioul IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_fioul END AS n_fioul,
    CASE WHEN t_charbon = 'VARCHAR' THEN trim(s_charbon, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_charbon IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_charbon END AS n_charbon,
    CASE WHEN t_gaz = 'VARCHAR' THEN trim(s_gaz, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_gaz IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_gaz END AS n_gaz,
    CASE WHEN t_nucleaire = 'VARCHAR' THEN trim(s_nucleaire, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_nucleaire IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_nucleaire END AS n_nucleaire,
    CASE WHEN t_eolien = 'VARCHAR' THEN trim(s_eolien, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_eolien IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_eolien END AS n_eolien,
    CASE WHEN t_solaire = 'VARCHAR' THEN trim(s_solaire, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_solaire IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_solaire END AS n_solaire,
    CASE WHEN t_hydraulique = 'VARCHAR' THEN trim(s_hydraulique, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_hydraulique IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_hydraulique END AS n_hydraulique,
    CASE WHEN t_pompage = 'VARCHAR' THEN trim(s_pompage, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_pompage IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_pompage END AS n_pompage,
    CASE WHEN t_bioenergies = 'VARCHAR' THEN trim(s_bioenergies, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_bioenergies IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_bioenergies END AS n_bioenergies,
    CASE WHEN t_ech_physiques = 'VARCHAR' THEN trim(s_ech_physiques, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_ech_physiques IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_ech_physiques END AS n_ech_physiques,
    CASE WHEN t_taux_co2 = 'VARCHAR' THEN trim(s_taux_co2, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_taux_co2 IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_taux_co2 END AS n_taux_co2,
    CASE WHEN t_ech_comm_angleterre = 'VARCHAR' THEN trim(s_ech_comm_angleterre, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_ech_comm_angleterre IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_ech_comm_angleterre END AS n_ech_comm_angleterre,
    CASE WHEN t_ech_comm_espagne = 'VARCHAR' THEN trim(s_ech_comm_espagne, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_ech_comm_espagne IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_ech_comm_espagne END AS n_ech_comm_espagne,
    CASE WHEN t_ech_comm_italie = 'VARCHAR' THEN trim(s_ech_comm_italie, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_ech_comm_italie IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_ech_comm_italie END AS n_ech_comm_italie,
    CASE WHEN t_fioul_tac = 'VARCHAR' THEN trim(s_fioul_tac, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_fioul_tac IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_fioul_tac END AS n_fioul_tac,
    CASE WHEN t_fioul_cogen = 'VARCHAR' THEN trim(s_fioul_cogen, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_fioul_cogen IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_fioul_cogen END AS n_fioul_cogen,
    CASE WHEN t_fioul_autres = 'VARCHAR' THEN trim(s_fioul_autres, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_fioul_autres IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_fioul_autres END AS n_fioul_autres,
    CASE WHEN t_gaz_tac = 'VARCHAR' THEN trim(s_gaz_tac, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_gaz_tac IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_gaz_tac END AS n_gaz_tac,
    CASE WHEN t_gaz_cogen = 'VARCHAR' THEN trim(s_gaz_cogen, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_gaz_cogen IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_gaz_cogen END AS n_gaz_cogen,
    CASE WHEN t_gaz_ccg = 'VARCHAR' THEN trim(s_gaz_ccg, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_gaz_ccg IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_gaz_ccg END AS n_gaz_ccg,
    CASE WHEN t_gaz_autres = 'VARCHAR' THEN trim(s_gaz_autres, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_gaz_autres IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_gaz_autres END AS n_gaz_autres,
    CASE WHEN t_hydraulique_fil_eau_eclusee = 'VARCHAR' THEN trim(s_hydraulique_fil_eau_eclusee, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_hydraulique_fil_eau_eclusee IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_hydraulique_fil_eau_eclusee END AS n_hydraulique_fil_eau_eclusee,
    CASE WHEN t_hydraulique_lacs = 'VARCHAR' THEN trim(s_hydraulique_lacs, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_hydraulique_lacs IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_hydraulique_lacs END AS n_hydraulique_lacs,
    CASE WHEN t_hydraulique_step_turbinage = 'VARCHAR' THEN trim(s_hydraulique_step_turbinage, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_hydraulique_step_turbinage IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_hydraulique_step_turbinage END AS n_hydraulique_step_turbinage,
    CASE WHEN t_bioenergies_dechets = 'VARCHAR' THEN trim(s_bioenergies_dechets, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_bioenergies_dechets IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_bioenergies_dechets END AS n_bioenergies_dechets,
    CASE WHEN t_bioenergies_biomasse = 'VARCHAR' THEN trim(s_bioenergies_biomasse, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_bioenergies_biomasse IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_bioenergies_biomasse END AS n_bioenergies_biomasse,
    CASE WHEN t_bioenergies_biogaz = 'VARCHAR' THEN trim(s_bioenergies_biogaz, ' ' || chr(9) || chr(10) || chr(13)) WHEN t_bioenergies_biogaz IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN s_bioenergies_biogaz END AS n_bioenergies_biogaz,
    CASE WHEN t_date_heure = 'VARCHAR' THEN s_date_heure END AS label
  FROM members
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(n_consommation, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_consommation AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_consommation AS DOUBLE)) AS INTEGER) END AS v_consommation,
    CASE WHEN regexp_full_match(n_prevision_j1, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_prevision_j1 AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_prevision_j1 AS DOUBLE)) AS INTEGER) END AS v_prevision_j1,
    CASE WHEN regexp_full_match(n_prevision_j, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_prevision_j AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_prevision_j AS DOUBLE)) AS INTEGER) END AS v_prevision_j,
    CASE WHEN regexp_full_match(n_fioul, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_fioul AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_fioul AS DOUBLE)) AS INTEGER) END AS v_fioul,
    CASE WHEN regexp_full_match(n_charbon, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_charbon AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_charbon AS DOUBLE)) AS INTEGER) END AS v_charbon,
    CASE WHEN regexp_full_match(n_gaz, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_gaz AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_gaz AS DOUBLE)) AS INTEGER) END AS v_gaz,
    CASE WHEN regexp_full_match(n_nucleaire, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_nucleaire AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_nucleaire AS DOUBLE)) AS INTEGER) END AS v_nucleaire,
    CASE WHEN regexp_full_match(n_eolien, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_eolien AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_eolien AS DOUBLE)) AS INTEGER) END AS v_eolien,
    CASE WHEN t_eolien_terrestre IS NOT NULL AND t_eolien_terrestre <> 'NULL' THEN s_eolien_terrestre END AS v_eolien_terrestre,
    CASE WHEN t_eolien_offshore IS NOT NULL AND t_eolien_offshore <> 'NULL' THEN s_eolien_offshore END AS v_eolien_offshore,
    CASE WHEN regexp_full_match(n_solaire, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_solaire AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_solaire AS DOUBLE)) AS INTEGER) END AS v_solaire,
    CASE WHEN regexp_full_match(n_hydraulique, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_hydraulique AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_hydraulique AS DOUBLE)) AS INTEGER) END AS v_hydraulique,
    CASE WHEN regexp_full_match(n_pompage, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_pompage AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_pompage AS DOUBLE)) AS INTEGER) END AS v_pompage,
    CASE WHEN regexp_full_match(n_bioenergies, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_bioenergies AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_bioenergies AS DOUBLE)) AS INTEGER) END AS v_bioenergies,
    CASE WHEN regexp_full_match(n_ech_physiques, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_ech_physiques AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_ech_physiques AS DOUBLE)) AS INTEGER) END AS v_ech_physiques,
    CASE WHEN regexp_full_match(n_taux_co2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_taux_co2 AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_taux_co2 AS DOUBLE)) AS INTEGER) END AS v_taux_co2,
    CASE WHEN regexp_full_match(n_ech_comm_angleterre, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_ech_comm_angleterre AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_ech_comm_angleterre AS DOUBLE)) AS INTEGER) END AS v_ech_comm_angleterre,
    CASE WHEN regexp_full_match(n_ech_comm_espagne, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_ech_comm_espagne AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_ech_comm_espagne AS DOUBLE)) AS INTEGER) END AS v_ech_comm_espagne,
    CASE WHEN regexp_full_match(n_ech_comm_italie, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_ech_comm_italie AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_ech_comm_italie AS DOUBLE)) AS INTEGER) END AS v_ech_comm_italie,
    CASE WHEN t_ech_comm_suisse IS NOT NULL AND t_ech_comm_suisse <> 'NULL' THEN s_ech_comm_suisse END AS v_ech_comm_suisse,
    CASE WHEN t_ech_comm_allemagne_belgique IS NOT NULL AND t_ech_comm_allemagne_belgique <> 'NULL' THEN s_ech_comm_allemagne_belgique END AS v_ech_comm_allemagne_belgique,
    CASE WHEN regexp_full_match(n_fioul_tac, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_fioul_tac AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_fioul_tac AS DOUBLE)) AS INTEGER) END AS v_fioul_tac,
    CASE WHEN regexp_full_match(n_fioul_cogen, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_fioul_cogen AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_fioul_cogen AS DOUBLE)) AS INTEGER) END AS v_fioul_cogen,
    CASE WHEN regexp_full_match(n_fioul_autres, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_fioul_autres AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_fioul_autres AS DOUBLE)) AS INTEGER) END AS v_fioul_autres,
    CASE WHEN regexp_full_match(n_gaz_tac, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_gaz_tac AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_gaz_tac AS DOUBLE)) AS INTEGER) END AS v_gaz_tac,
    CASE WHEN regexp_full_match(n_gaz_cogen, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_gaz_cogen AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_gaz_cogen AS DOUBLE)) AS INTEGER) END AS v_gaz_cogen,
    CASE WHEN regexp_full_match(n_gaz_ccg, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_gaz_ccg AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_gaz_ccg AS DOUBLE)) AS INTEGER) END AS v_gaz_ccg,
    CASE WHEN regexp_full_match(n_gaz_autres, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_gaz_autres AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_gaz_autres AS DOUBLE)) AS INTEGER) END AS v_gaz_autres,
    CASE WHEN regexp_full_match(n_hydraulique_fil_eau_eclusee, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_hydraulique_fil_eau_eclusee AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_hydraulique_fil_eau_eclusee AS DOUBLE)) AS INTEGER) END AS v_hydraulique_fil_eau_eclusee,
    CASE WHEN regexp_full_match(n_hydraulique_lacs, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_hydraulique_lacs AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_hydraulique_lacs AS DOUBLE)) AS INTEGER) END AS v_hydraulique_lacs,
    CASE WHEN regexp_full_match(n_hydraulique_step_turbinage, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_hydraulique_step_turbinage AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_hydraulique_step_turbinage AS DOUBLE)) AS INTEGER) END AS v_hydraulique_step_turbinage,
    CASE WHEN regexp_full_match(n_bioenergies_dechets, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_bioenergies_dechets AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_bioenergies_dechets AS DOUBLE)) AS INTEGER) END AS v_bioenergies_dechets,
    CASE WHEN regexp_full_match(n_bioenergies_biomasse, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_bioenergies_biomasse AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_bioenergies_biomasse AS DOUBLE)) AS INTEGER) END AS v_bioenergies_biomasse,
    CASE WHEN regexp_full_match(n_bioenergies_biogaz, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(n_bioenergies_biogaz AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(n_bioenergies_biogaz AS DOUBLE)) AS INTEGER) END AS v_bioenergies_biogaz,
    CASE WHEN t_stockage_batterie IS NOT NULL AND t_stockage_batterie <> 'NULL' THEN s_stockage_batterie END AS v_stockage_batterie,
    CASE WHEN t_destockage_batterie IS NOT NULL AND t_destockage_batterie <> 'NULL' THEN s_destockage_batterie END AS v_destockage_batterie,
    CASE WHEN regexp_full_match(label, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}') THEN timezone('UTC', try_strptime(replace(label, 'T', ' '), '%Y-%m-%d %H:%M:%S%z')) END AS at_utc,
    CASE WHEN regexp_full_match(label, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(label, '%Y-%m-%dT%H:%M:%S') END AS wall
  FROM texts
), timed AS (
  SELECT *, timezone('UTC', timezone(zone, wall)) AS guess FROM typed
), checked AS (
  SELECT *,
    coalesce(at_utc,
      CASE WHEN timezone(zone, timezone('UTC', guess - INTERVAL 1 HOUR)) = wall THEN guess - INTERVAL 1 HOUR
           WHEN timezone(zone, timezone('UTC', guess)) = wall THEN guess END) AS event_utc,
    ((t_consommation IS NOT NULL AND t_consommation <> 'NULL' AND (n_consommation IS NULL OR (n_consommation <> '' AND v_consommation IS NULL)))
      OR (t_prevision_j1 IS NOT NULL AND t_prevision_j1 <> 'NULL' AND (n_prevision_j1 IS NULL OR (n_prevision_j1 <> '' AND v_prevision_j1 IS NULL)))
      OR (t_prevision_j IS NOT NULL AND t_prevision_j <> 'NULL' AND (n_prevision_j IS NULL OR (n_prevision_j <> '' AND v_prevision_j IS NULL)))
      OR (t_fioul IS NOT NULL AND t_fioul <> 'NULL' AND (n_fioul IS NULL OR (n_fioul <> '' AND v_fioul IS NULL)))
      OR (t_charbon IS NOT NULL AND t_charbon <> 'NULL' AND (n_charbon IS NULL OR (n_charbon <> '' AND v_charbon IS NULL)))
      OR (t_gaz IS NOT NULL AND t_gaz <> 'NULL' AND (n_gaz IS NULL OR (n_gaz <> '' AND v_gaz IS NULL)))
      OR (t_nucleaire IS NOT NULL AND t_nucleaire <> 'NULL' AND (n_nucleaire IS NULL OR (n_nucleaire <> '' AND v_nucleaire IS NULL)))
      OR (t_eolien IS NOT NULL AND t_eolien <> 'NULL' AND (n_eolien IS NULL OR (n_eolien <> '' AND v_eolien IS NULL)))
      OR coalesce(length(v_eolien_terrestre) > 255, false)
      OR coalesce(length(v_eolien_offshore) > 255, false)
      OR (t_solaire IS NOT NULL AND t_solaire <> 'NULL' AND (n_solaire IS NULL OR (n_solaire <> '' AND v_solaire IS NULL)))
      OR (t_hydraulique IS NOT NULL AND t_hydraulique <> 'NULL' AND (n_hydraulique IS NULL OR (n_hydraulique <> '' AND v_hydraulique IS NULL)))
      OR (t_pompage IS NOT NULL AND t_pompage <> 'NULL' AND (n_pompage IS NULL OR (n_pompage <> '' AND v_pompage IS NULL)))
      OR (t_bioenergies IS NOT NULL AND t_bioenergies <> 'NULL' AND (n_bioenergies IS NULL OR (n_bioenergies <> '' AND v_bioenergies IS NULL)))
      OR (t_ech_physiques IS NOT NULL AND t_ech_physiques <> 'NULL' AND (n_ech_physiques IS NULL OR (n_ech_physiques <> '' AND v_ech_physiques IS NULL)))
      OR (t_taux_co2 IS NOT NULL AND t_taux_co2 <> 'NULL' AND (n_taux_co2 IS NULL OR (n_taux_co2 <> '' AND v_taux_co2 IS NULL)))
      OR (t_ech_comm_angleterre IS NOT NULL AND t_ech_comm_angleterre <> 'NULL' AND (n_ech_comm_angleterre IS NULL OR (n_ech_comm_angleterre <> '' AND v_ech_comm_angleterre IS NULL)))
      OR (t_ech_comm_espagne IS NOT NULL AND t_ech_comm_espagne <> 'NULL' AND (n_ech_comm_espagne IS NULL OR (n_ech_comm_espagne <> '' AND v_ech_comm_espagne IS NULL)))
      OR (t_ech_comm_italie IS NOT NULL AND t_ech_comm_italie <> 'NULL' AND (n_ech_comm_italie IS NULL OR (n_ech_comm_italie <> '' AND v_ech_comm_italie IS NULL)))
      OR coalesce(length(v_ech_comm_suisse) > 255, false)
      OR coalesce(length(v_ech_comm_allemagne_belgique) > 255, false)
      OR (t_fioul_tac IS NOT NULL AND t_fioul_tac <> 'NULL' AND (n_fioul_tac IS NULL OR (n_fioul_tac <> '' AND v_fioul_tac IS NULL)))
      OR (t_fioul_cogen IS NOT NULL AND t_fioul_cogen <> 'NULL' AND (n_fioul_cogen IS NULL OR (n_fioul_cogen <> '' AND v_fioul_cogen IS NULL)))
      OR (t_fioul_autres IS NOT NULL AND t_fioul_autres <> 'NULL' AND (n_fioul_autres IS NULL OR (n_fioul_autres <> '' AND v_fioul_autres IS NULL)))
      OR (t_gaz_tac IS NOT NULL AND t_gaz_tac <> 'NULL' AND (n_gaz_tac IS NULL OR (n_gaz_tac <> '' AND v_gaz_tac IS NULL)))
      OR (t_gaz_cogen IS NOT NULL AND t_gaz_cogen <> 'NULL' AND (n_gaz_cogen IS NULL OR (n_gaz_cogen <> '' AND v_gaz_cogen IS NULL)))
      OR (t_gaz_ccg IS NOT NULL AND t_gaz_ccg <> 'NULL' AND (n_gaz_ccg IS NULL OR (n_gaz_ccg <> '' AND v_gaz_ccg IS NULL)))
      OR (t_gaz_autres IS NOT NULL AND t_gaz_autres <> 'NULL' AND (n_gaz_autres IS NULL OR (n_gaz_autres <> '' AND v_gaz_autres IS NULL)))
      OR (t_hydraulique_fil_eau_eclusee IS NOT NULL AND t_hydraulique_fil_eau_eclusee <> 'NULL' AND (n_hydraulique_fil_eau_eclusee IS NULL OR (n_hydraulique_fil_eau_eclusee <> '' AND v_hydraulique_fil_eau_eclusee IS NULL)))
      OR (t_hydraulique_lacs IS NOT NULL AND t_hydraulique_lacs <> 'NULL' AND (n_hydraulique_lacs IS NULL OR (n_hydraulique_lacs <> '' AND v_hydraulique_lacs IS NULL)))
      OR (t_hydraulique_step_turbinage IS NOT NULL AND t_hydraulique_step_turbinage <> 'NULL' AND (n_hydraulique_step_turbinage IS NULL OR (n_hydraulique_step_turbinage <> '' AND v_hydraulique_step_turbinage IS NULL)))
      OR (t_bioenergies_dechets IS NOT NULL AND t_bioenergies_dechets <> 'NULL' AND (n_bioenergies_dechets IS NULL OR (n_bioenergies_dechets <> '' AND v_bioenergies_dechets IS NULL)))
      OR (t_bioenergies_biomasse IS NOT NULL AND t_bioenergies_biomasse <> 'NULL' AND (n_bioenergies_biomasse IS NULL OR (n_bioenergies_biomasse <> '' AND v_bioenergies_biomasse IS NULL)))
      OR (t_bioenergies_biogaz IS NOT NULL AND t_bioenergies_biogaz <> 'NULL' AND (n_bioenergies_biogaz IS NULL OR (n_bioenergies_biogaz <> '' AND v_bioenergies_biogaz IS NULL)))
      OR coalesce(length(v_stockage_batterie) > 255, false)
      OR coalesce(length(v_destockage_batterie) > 255, false)) AS bad_value,
    NOT is_obj OR NOT coalesce(regexp_matches(value_text, '^\s*\{') AND regexp_matches(value_text, '\}\s*$'), false) AS malformed,
    coalesce(len(list_filter(names, lambda x: x NOT IN ('date_heure', 'consommation', 'prevision_j1', 'prevision_j', 'fioul', 'charbon', 'gaz', 'nucleaire', 'eolien', 'eolien_terrestre', 'eolien_offshore', 'solaire', 'hydraulique', 'pompage', 'bioenergies', 'ech_physiques', 'taux_co2', 'ech_comm_angleterre', 'ech_comm_espagne', 'ech_comm_italie', 'ech_comm_suisse', 'ech_comm_allemagne_belgique', 'fioul_tac', 'fioul_cogen', 'fioul_autres', 'gaz_tac', 'gaz_cogen', 'gaz_ccg', 'gaz_autres', 'hydraulique_fil_eau_eclusee', 'hydraulique_lacs', 'hydraulique_step_turbinage', 'bioenergies_dechets', 'bioenergies_biomasse', 'bioenergies_biogaz', 'stockage_batterie', 'destockage_batterie'))) > 0, false) AS unknown_field
  FROM timed
)
SELECT topic, "partition", "offset", "timestamp", key_text, value_text, perimetre,
  label AS date_heure,
  timezone('UTC', event_utc) AS event_time,
  v_consommation AS consommation,
  v_prevision_j1 AS prevision_j1,
  v_prevision_j AS prevision_j,
  v_fioul AS fioul,
  v_charbon AS charbon,
  v_gaz AS gaz,
  v_nucleaire AS nucleaire,
  v_eolien AS eolien,
  v_eolien_terrestre AS eolien_terrestre,
  v_eolien_offshore AS eolien_offshore,
  v_solaire AS solaire,
  v_hydraulique AS hydraulique,
  v_pompage AS pompage,
  v_bioenergies AS bioenergies,
  v_ech_physiques AS ech_physiques,
  v_taux_co2 AS taux_co2,
  v_ech_comm_angleterre AS ech_comm_angleterre,
  v_ech_comm_espagne AS ech_comm_espagne,
  v_ech_comm_italie AS ech_comm_italie,
  v_ech_comm_suisse AS ech_comm_suisse,
  v_ech_comm_allemagne_belgique AS ech_comm_allemagne_belgique,
  v_fioul_tac AS fioul_tac,
  v_fioul_cogen AS fioul_cogen,
  v_fioul_autres AS fioul_autres,
  v_gaz_tac AS gaz_tac,
  v_gaz_cogen AS gaz_cogen,
  v_gaz_ccg AS gaz_ccg,
  v_gaz_autres AS gaz_autres,
  v_hydraulique_fil_eau_eclusee AS hydraulique_fil_eau_eclusee,
  v_hydraulique_lacs AS hydraulique_lacs,
  v_hydraulique_step_turbinage AS hydraulique_step_turbinage,
  v_bioenergies_dechets AS bioenergies_dechets,
  v_bioenergies_biomasse AS bioenergies_biomasse,
  v_bioenergies_biogaz AS bioenergies_biogaz,
  v_stockage_batterie AS stockage_batterie,
  v_destockage_batterie AS destockage_batterie,
  CASE WHEN malformed THEN 'malformed' WHEN unknown_field THEN 'unknown_field'
       WHEN perimetre IS NULL OR label IS NULL OR event_utc IS NULL THEN 'bad_key'
       WHEN bad_value THEN 'bad_value' END AS reason
FROM checked
