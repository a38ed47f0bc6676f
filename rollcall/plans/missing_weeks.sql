WITH b AS (
  SELECT r.league_id, min(r.game_date) AS lo, max(r.game_date) AS hi, any_value(l.game_weekday) AS wd
  FROM roster_lines r JOIN leagues l ON l.league_id = r.league_id GROUP BY r.league_id
),
days AS (
  SELECT b.league_id, CAST(d AS DATE) AS game_date, b.wd
  FROM b, generate_series(b.lo + 1, b.hi - 1, INTERVAL 1 DAY) g(d)
)
SELECT league_id, game_date FROM days
WHERE dayname(game_date) = wd
  AND NOT EXISTS (SELECT 1 FROM roster_lines r WHERE r.league_id = days.league_id AND r.game_date = days.game_date)
