SELECT DISTINCT 'venue' AS rule, r.league_id, r.source, r.game_date, CAST(NULL AS VARCHAR) AS player, r.venue AS value
FROM roster_lines r LEFT JOIN leagues l ON l.league_id = r.league_id
WHERE r.venue IS NOT NULL AND NOT coalesce(list_contains(l.allowed_venues, r.venue), false)
