-- with: facts
, heads AS (
  SELECT league_id, game_date, count(*) FILTER (WHERE attend = 'Yes') AS n
  FROM facts WHERE game_on = 'Yes' GROUP BY 1, 2
),
g AS (SELECT DISTINCT league_id, game_date, venue FROM facts WHERE game_on = 'Yes')
SELECT g.league_id, g.venue, CAST(date_trunc('quarter', g.game_date) AS DATE) AS quarter_start,
  count(*)::BIGINT AS games, avg(h.n)::DOUBLE AS avg_turnout
FROM g JOIN heads h ON h.league_id = g.league_id AND h.game_date = g.game_date
GROUP BY g.league_id, g.venue, CAST(date_trunc('quarter', g.game_date) AS DATE)
