-- with: facts, timeframes
, went AS (
  SELECT league_id, timeframe, player, count(*) AS attended, max(game_date) AS last_attended
  FROM tf WHERE game_on = 'Yes' AND attend = 'Yes' GROUP BY 1, 2, 3
),
w AS (
  SELECT league_id, timeframe, big_cash AS player, count(DISTINCT game_date) AS wins
  FROM tf WHERE game_on = 'Yes' AND big_cash IS NOT NULL GROUP BY 1, 2, 3
),
frames AS (SELECT league_id, unnest(['Current Year', 'Previous Year', 'All Data']) AS timeframe FROM leagues),
people AS (SELECT league_id, member_id, trim(display_name, ' ' || chr(9) || chr(10) || chr(13)) AS player, home_town FROM members)
SELECT fr.league_id, fr.timeframe, p.member_id, p.player, p.home_town,
  coalesce(went.attended, 0)::BIGINT AS attended, coalesce(w.wins, 0)::BIGINT AS wins, went.last_attended
FROM people p JOIN frames fr ON fr.league_id = p.league_id
LEFT JOIN went ON went.league_id = fr.league_id AND went.timeframe = fr.timeframe AND went.player = p.player
LEFT JOIN w ON w.league_id = fr.league_id AND w.timeframe = fr.timeframe AND w.player = p.player
