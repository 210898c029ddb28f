-- include: latest_per_key
SELECT perimetre, CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS "rows",
  avg(consommation) AS avg_consommation, avg(prevision_j) AS avg_prevision_j, avg(prevision_j1) AS avg_prevision_j1,
  avg(consommation::BIGINT - prevision_j) AS bias_j, avg(abs(consommation::BIGINT - prevision_j)) AS mae_j,
  avg(consommation::BIGINT - prevision_j1) AS bias_j1, avg(abs(consommation::BIGINT - prevision_j1)) AS mae_j1
FROM latest_per_key GROUP BY 1, 2
