-- include: latest_per_key
SELECT perimetre, CAST(timezone('UTC', event_time) AS DATE) AS day,
  sum(pompage)::BIGINT AS pumping,
  sum((CASE WHEN regexp_full_match(trim(stockage_batterie, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(stockage_batterie, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(trim(stockage_batterie, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) AS INTEGER) END))::BIGINT AS battery_charge,
  sum((CASE WHEN regexp_full_match(trim(destockage_batterie, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(destockage_batterie, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(trim(destockage_batterie, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) AS INTEGER) END))::BIGINT AS battery_discharge,
  count(*) AS "rows"
FROM latest_per_key GROUP BY 1, 2
