-- with: facts
, d AS (SELECT DISTINCT league_id, game_date FROM facts WHERE game_on = 'Yes'),
s AS (SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY game_date) AS i FROM d),
present AS (SELECT DISTINCT f.league_id, f.game_date, f.player, s.i FROM facts f JOIN s USING (league_id, game_date)),
went AS (SELECT DISTINCT f.league_id, f.player, s.i FROM facts f JOIN s USING (league_id, game_date)
         WHERE f.game_on = 'Yes' AND f.attend = 'Yes')
SELECT p.league_id, p.game_date, p.player,
  count(w.i)::BIGINT AS attended_in_window,
  count(w.i) / least(p.i, 8)::DOUBLE AS rate
FROM present p LEFT JOIN went w ON w.league_id = p.league_id AND w.player = p.player AND w.i BETWEEN p.i - 7 AND p.i
GROUP BY p.league_id, p.game_date, p.player, p.i
