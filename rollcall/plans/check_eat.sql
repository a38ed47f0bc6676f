SELECT 'eat' AS rule, league_id, source, game_date, player, eat AS value
FROM roster_lines WHERE eat IS NOT NULL AND eat NOT IN ('Yes', 'No')
