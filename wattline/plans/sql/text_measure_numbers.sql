-- include: decoded_log
SELECT topic, "partition", "offset",
  CASE WHEN regexp_full_match(trim(eolien_terrestre, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(eolien_terrestre, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(trim(eolien_terrestre, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) AS INTEGER) END AS eolien_terrestre_mw,
  CASE WHEN regexp_full_match(trim(eolien_offshore, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(eolien_offshore, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(trim(eolien_offshore, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) AS INTEGER) END AS eolien_offshore_mw,
  CASE WHEN regexp_full_match(trim(ech_comm_suisse, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(ech_comm_suisse, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(trim(ech_comm_suisse, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) AS INTEGER) END AS ech_comm_suisse_mw,
  CASE WHEN regexp_full_match(trim(ech_comm_allemagne_belgique, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(ech_comm_allemagne_belgique, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(trim(ech_comm_allemagne_belgique, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) AS INTEGER) END AS ech_comm_allemagne_belgique_mw,
  CASE WHEN regexp_full_match(trim(stockage_batterie, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(stockage_batterie, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(trim(stockage_batterie, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) AS INTEGER) END AS stockage_batterie_mw,
  CASE WHEN regexp_full_match(trim(destockage_batterie, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(try_cast(trim(destockage_batterie, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(try_cast(trim(destockage_batterie, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) AS INTEGER) END AS destockage_batterie_mw
FROM decoded_log WHERE reason IS NULL
