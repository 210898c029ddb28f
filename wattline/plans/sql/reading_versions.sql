-- Runs of equal measures among a reading's messages in arrival order.
-- include: decode_messages
WITH packed AS (
  SELECT *, row(consommation, prevision_j1, prevision_j, fioul, charbon, gaz, nucleaire, eolien, eolien_terrestre, eolien_offshore, solaire, hydraulique, pompage, bioenergies, ech_physiques, taux_co2, ech_comm_angleterre, ech_comm_espagne, ech_comm_italie, ech_comm_suisse, ech_comm_allemagne_belgique, fioul_tac, fioul_cogen, fioul_autres, gaz_tac, gaz_cogen, gaz_ccg, gaz_autres, hydraulique_fil_eau_eclusee, hydraulique_lacs, hydraulique_step_turbinage, bioenergies_dechets, bioenergies_biomasse, bioenergies_biogaz, stockage_batterie, destockage_batterie) AS measures FROM decode_messages
), compared AS (
  SELECT *, lag(measures) OVER w AS before, row_number() OVER w AS n FROM packed
  WINDOW w AS (PARTITION BY perimetre, event_time ORDER BY "timestamp", "partition", "offset")
)
SELECT perimetre, event_time, row_number() OVER v AS version, "timestamp" AS valid_from, lead("timestamp") OVER v AS valid_to,
       consommation, prevision_j1, prevision_j, fioul, charbon, gaz, nucleaire, eolien, eolien_terrestre, eolien_offshore, solaire, hydraulique, pompage, bioenergies, ech_physiques, taux_co2, ech_comm_angleterre, ech_comm_espagne, ech_comm_italie, ech_comm_suisse, ech_comm_allemagne_belgique, fioul_tac, fioul_cogen, fioul_autres, gaz_tac, gaz_cogen, gaz_ccg, gaz_autres, hydraulique_fil_eau_eclusee, hydraulique_lacs, hydraulique_step_turbinage, bioenergies_dechets, bioenergies_biomasse, bioenergies_biogaz, stockage_batterie, destockage_batterie
FROM compared WHERE n = 1 OR measures IS DISTINCT FROM before
WINDOW v AS (PARTITION BY perimetre, event_time ORDER BY "timestamp", "partition", "offset")
