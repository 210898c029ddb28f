-- include: consumption_vs_forecast
SELECT * FROM consumption_vs_forecast
