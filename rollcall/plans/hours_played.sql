-- with: facts, timeframes
, c AS (
  SELECT t.league_id, t.timeframe, t.player, (count(*) * any_value(l.hours_per_game))::BIGINT AS hours
  FROM tf t JOIN leagues l ON l.league_id = t.league_id
  WHERE t.game_on = 'Yes' AND t.attend = 'Yes'
  GROUP BY t.league_id, t.timeframe, t.player
)
SELECT league_id, timeframe, player, hours,
  CASE WHEN hours // 24 > 0 AND hours % 24 > 0 THEN (hours // 24) || ' days and ' || (hours % 24) || ' hours'
       WHEN hours = 0 THEN ''
       WHEN hours % 24 = 0 THEN (hours // 24) || ' days'
       ELSE (hours % 24) || ' hours' END AS time_played
FROM c
