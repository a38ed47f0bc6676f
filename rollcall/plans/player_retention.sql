-- with: facts, timeframes
, pp AS (SELECT DISTINCT league_id, player FROM tf WHERE timeframe = 'Previous Year' AND game_on = 'Yes' AND attend = 'Yes'),
cc AS (SELECT DISTINCT league_id, player FROM tf WHERE timeframe = 'Current Year' AND game_on = 'Yes' AND attend = 'Yes')
SELECT l.league_id,
  (SELECT count(*) FROM pp WHERE pp.league_id = l.league_id)::BIGINT AS previous_players,
  (SELECT count(*) FROM cc WHERE cc.league_id = l.league_id)::BIGINT AS current_players,
  (SELECT count(*) FROM pp JOIN cc USING (league_id, player) WHERE pp.league_id = l.league_id)::BIGINT AS returning,
  (SELECT count(*) FROM cc WHERE cc.league_id = l.league_id AND NOT EXISTS (SELECT 1 FROM pp WHERE pp.league_id = cc.league_id AND pp.player = cc.player))::BIGINT AS new_players,
  (SELECT count(*) FROM pp WHERE pp.league_id = l.league_id AND NOT EXISTS (SELECT 1 FROM cc WHERE cc.league_id = pp.league_id AND cc.player = pp.player))::BIGINT AS lost_players
FROM leagues l
