-- include: decoded_log
SELECT topic, "partition", "offset", consommation, prevision_j1, prevision_j, fioul, charbon, gaz, nucleaire, eolien, eolien_terrestre, eolien_offshore, solaire, hydraulique, pompage, bioenergies, ech_physiques, taux_co2, ech_comm_angleterre, ech_comm_espagne, ech_comm_italie, ech_comm_suisse, ech_comm_allemagne_belgique, fioul_tac, fioul_cogen, fioul_autres, gaz_tac, gaz_cogen, gaz_ccg, gaz_autres, hydraulique_fil_eau_eclusee, hydraulique_lacs, hydraulique_step_turbinage, bioenergies_dechets, bioenergies_biomasse, bioenergies_biogaz, stockage_batterie, destockage_batterie FROM decoded_log WHERE reason IS NULL
