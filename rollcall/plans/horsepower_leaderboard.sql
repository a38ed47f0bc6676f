SELECT league_id, member_id, trim(display_name, ' ' || chr(9) || chr(10) || chr(13)) AS player, engine_hp, home_town,
  (row_number() OVER (PARTITION BY league_id ORDER BY engine_hp DESC, trim(display_name, ' ' || chr(9) || chr(10) || chr(13)) COLLATE "binary", member_id))::INTEGER AS position
FROM members WHERE engine_hp IS NOT NULL
