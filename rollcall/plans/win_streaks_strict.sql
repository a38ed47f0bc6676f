-- with: facts
, g AS (SELECT DISTINCT league_id, game_date, big_cash AS player FROM facts WHERE game_on = 'Yes' AND big_cash IS NOT NULL),
o AS (
  SELECT *, lag(player) OVER w AS pp, lag(game_date) OVER w AS pd
  FROM g WINDOW w AS (PARTITION BY league_id ORDER BY game_date, player COLLATE "binary")
),
b AS (
  SELECT *, sum(CASE WHEN pp IS NULL OR pp <> player OR game_date - pd > 7 THEN 1 ELSE 0 END)
    OVER (PARTITION BY league_id ORDER BY game_date, player COLLATE "binary" ROWS UNBOUNDED PRECEDING) AS run
  FROM o
)
SELECT league_id, min(game_date) AS start_date, max(game_date) AS end_date, player, count(*)::BIGINT AS wins,
  ((max(game_date) - min(game_date)) // 7 + 1)::INTEGER AS weeks
FROM b GROUP BY league_id, run, player HAVING count(*) >= 2
