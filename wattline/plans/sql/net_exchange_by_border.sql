-- include: latest_per_key
WITH v AS (
  SELECT perimetre, CAST(date_trunc('month', timezone('UTC', event_time)) AS DATE) AS month,
    ech_comm_angleterre AS angleterre, ech_comm_espagne AS espagne, ech_comm_italie AS italie,
    (CASE WHEN regexp_full_match(trim(ech_comm_suisse, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(ech_comm_suisse, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(trim(ech_comm_suisse, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) AS INTEGER) END) AS suisse, (CASE WHEN regexp_full_match(trim(ech_comm_allemagne_belgique, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(ech_comm_allemagne_belgique, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(trim(ech_comm_allemagne_belgique, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) AS INTEGER) END) AS allemagne_belgique
  FROM latest_per_key
), long AS (
  UNPIVOT v ON angleterre, espagne, italie, suisse, allemagne_belgique INTO NAME border VALUE val
)
SELECT perimetre, month, border, sum(val)::BIGINT AS net_sum, count(val) AS readings
FROM long GROUP BY 1, 2, 3 HAVING count(val) > 0
