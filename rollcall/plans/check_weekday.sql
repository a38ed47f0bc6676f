SELECT DISTINCT 'weekday' AS rule, r.league_id, r.source, r.game_date, CAST(NULL AS VARCHAR) AS player, dayname(r.game_date) AS value
FROM roster_lines r JOIN leagues l ON l.league_id = r.league_id
WHERE dayname(r.game_date) <> l.game_weekday
