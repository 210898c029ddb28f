-- Per area and integer measure: the first published value of each reading
-- against its latest one.
-- include: decoded_log
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY perimetre, event_time ORDER BY "timestamp", "partition", "offset") AS from_start,
         row_number() OVER (PARTITION BY perimetre, event_time ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS from_end
  FROM decoded_log WHERE reason IS NULL
), ends AS (
  SELECT perimetre, event_time, from_start, from_end,
         consommation, prevision_j1, prevision_j, fioul, charbon, gaz, nucleaire, eolien, solaire,
         hydraulique, pompage, bioenergies, ech_physiques, taux_co2, ech_comm_angleterre, ech_comm_espagne,
         ech_comm_italie, fioul_tac, fioul_cogen, fioul_autres, gaz_tac, gaz_cogen, gaz_ccg, gaz_autres,
         hydraulique_fil_eau_eclusee, hydraulique_lacs, hydraulique_step_turbinage, bioenergies_dechets,
         bioenergies_biomasse, bioenergies_biogaz
  FROM ranked WHERE from_start = 1 OR from_end = 1
), long AS (
  SELECT * FROM ends UNPIVOT INCLUDE NULLS (
    v FOR measure IN (COLUMNS(* EXCLUDE (perimetre, event_time, from_start, from_end))))
), pairs AS (
  SELECT perimetre, event_time, measure,
         max(v) FILTER (WHERE from_start = 1) AS was, max(v) FILTER (WHERE from_end = 1) AS latest
  FROM long GROUP BY perimetre, event_time, measure
)
SELECT perimetre, measure, count(latest - was) AS readings, count(*) FILTER (WHERE latest <> was) AS changed,
       avg(latest - was) AS mean_change, avg(abs(latest - was)) AS mean_abs_change,
       count(*) FILTER (WHERE was IS NULL AND latest IS NOT NULL) AS filled_later
FROM pairs GROUP BY perimetre, measure
