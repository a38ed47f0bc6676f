SELECT league_id, member_id, trim(display_name, ' ' || chr(9) || chr(10) || chr(13)) AS player, trophies,
  CASE WHEN trophies = 1 THEN '1 trophy' ELSE trophies || ' trophies' END AS label,
  (row_number() OVER (PARTITION BY league_id ORDER BY trophies DESC, trim(display_name, ' ' || chr(9) || chr(10) || chr(13)) COLLATE "binary", member_id))::INTEGER AS position
FROM members WHERE trophies IS NOT NULL
