-- with: facts
, g AS (SELECT DISTINCT league_id, game_date, big_cash AS player FROM facts WHERE game_on = 'Yes' AND big_cash IS NOT NULL),
o AS (
  SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY game_date, player COLLATE "binary") AS i,
         row_number() OVER (PARTITION BY league_id, player ORDER BY game_date) AS j
  FROM g
)
SELECT league_id, min(game_date) AS start_date, max(game_date) AS end_date, player, count(*)::BIGINT AS wins,
  ((max(game_date) - min(game_date)) // 7 + 1)::INTEGER AS weeks
FROM o GROUP BY league_id, player, i - j HAVING count(*) >= 2
