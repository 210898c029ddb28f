-- The state table: per (perimetre, event_time) the valid message with the
-- greatest (timestamp, partition, offset), as a whole row.
-- include: decoded_log
SELECT perimetre, event_time, date_heure,
       consommation, prevision_j1, prevision_j, fioul, charbon, gaz, nucleaire, eolien, eolien_terrestre, eolien_offshore, solaire, hydraulique, pompage, bioenergies, ech_physiques, taux_co2, ech_comm_angleterre, ech_comm_espagne, ech_comm_italie, ech_comm_suisse, ech_comm_allemagne_belgique, fioul_tac, fioul_cogen, fioul_autres, gaz_tac, gaz_cogen, gaz_ccg, gaz_autres, hydraulique_fil_eau_eclusee, hydraulique_lacs, hydraulique_step_turbinage, bioenergies_dechets, bioenergies_biomasse, bioenergies_biogaz, stockage_batterie, destockage_batterie,
       "timestamp" AS seq_ts, "partition" AS seq_partition, "offset" AS seq_offset
FROM (
  SELECT *, row_number() OVER (PARTITION BY perimetre, event_time
                               ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM decoded_log WHERE reason IS NULL
) WHERE rn = 1
