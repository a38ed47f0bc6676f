-- with: facts, timeframes
, frames AS (
  SELECT l.league_id, x.timeframe FROM leagues l
  CROSS JOIN (VALUES ('Current Year'), ('Previous Year'), ('All Data')) x(timeframe)
),
z AS (
  SELECT t.*, CASE WHEN t.venue IS NOT NULL AND list_contains(coalesce(l.outside_venues, []), t.venue)
                   THEN 'outside' ELSE 'inside' END AS zone
  FROM tf t LEFT JOIN leagues l ON l.league_id = t.league_id
  WHERE t.game_on = 'Yes'
),
c AS (
  SELECT league_id, timeframe, count(DISTINCT game_date) AS total_games,
    count(DISTINCT game_date) FILTER (WHERE zone = 'inside') AS games_inside,
    count(DISTINCT game_date) FILTER (WHERE zone = 'outside') AS games_outside
  FROM z GROUP BY league_id, timeframe
)
SELECT fr.league_id, fr.timeframe,
  coalesce(c.total_games, 0)::BIGINT AS total_games,
  coalesce(c.games_inside, 0)::BIGINT AS games_inside,
  coalesce(c.games_outside, 0)::BIGINT AS games_outside,
  round(100.0 * c.games_inside / nullif(c.total_games, 0), 1)::DOUBLE AS pct_inside,
  round(100.0 * c.games_outside / nullif(c.total_games, 0), 1)::DOUBLE AS pct_outside
FROM frames fr LEFT JOIN c ON c.league_id = fr.league_id AND c.timeframe = fr.timeframe
