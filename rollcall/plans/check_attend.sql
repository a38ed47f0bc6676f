SELECT 'attend' AS rule, league_id, source, game_date, player, attend AS value
FROM roster_lines WHERE attend IS NOT NULL AND attend NOT IN ('Yes', 'No')
