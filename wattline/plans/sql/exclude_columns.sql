SELECT * EXCLUDE (perimetre, nature, date, heure) FROM grid_export
