SELECT league_id, game_date, count(DISTINCT source)::BIGINT AS forms, count(DISTINCT venue)::BIGINT AS venues
FROM roster_lines GROUP BY league_id, game_date HAVING count(DISTINCT source) > 1
