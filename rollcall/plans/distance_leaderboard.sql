SELECT league_id, member_id, trim(display_name, ' ' || chr(9) || chr(10) || chr(13)) AS player, distance_km,
  CAST(round(CAST(distance_km AS DECIMAL(18,6)), 1) AS DECIMAL(18,1))::VARCHAR || ' km' AS label,
  (row_number() OVER (PARTITION BY league_id ORDER BY distance_km, trim(display_name, ' ' || chr(9) || chr(10) || chr(13)) COLLATE "binary", member_id))::INTEGER AS position
FROM members WHERE distance_km IS NOT NULL
