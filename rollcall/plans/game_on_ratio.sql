-- with: facts, timeframes
, frames AS (
  SELECT l.league_id, x.timeframe FROM leagues l
  CROSS JOIN (VALUES ('Current Year'), ('Previous Year'), ('All Data')) x(timeframe)
),
c AS (
  SELECT league_id, timeframe, count(DISTINCT game_date) AS total_games,
    count(DISTINCT game_date) FILTER (WHERE game_on = 'Yes') AS games_had,
    count(DISTINCT game_date) FILTER (WHERE game_on = 'No') AS games_not_had
  FROM tf GROUP BY league_id, timeframe
)
SELECT fr.league_id, fr.timeframe,
  coalesce(c.total_games, 0)::BIGINT AS total_games,
  coalesce(c.games_had, 0)::BIGINT AS games_had,
  coalesce(c.games_not_had, 0)::BIGINT AS games_not_had,
  round(100.0 * c.games_had / nullif(c.total_games, 0), 1)::DOUBLE AS pct_on,
  round(100.0 * c.games_not_had / nullif(c.total_games, 0), 1)::DOUBLE AS pct_off
FROM frames fr LEFT JOIN c ON c.league_id = fr.league_id AND c.timeframe = fr.timeframe
