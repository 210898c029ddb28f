-- include: production_mix
SELECT * FROM production_mix
