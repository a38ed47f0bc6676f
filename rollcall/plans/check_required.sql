SELECT 'required' AS rule, league_id, source, game_date, player, player AS value
FROM roster_lines WHERE player IS NULL OR trim(player, ' ' || chr(9) || chr(10) || chr(13)) = ''
