-- The national area's daily production mix.
-- include: production_mix
SELECT day, source, production, share FROM production_mix WHERE perimetre = 'national'
