-- with: facts, timeframes
SELECT league_id, timeframe, venue, count(DISTINCT game_date)::BIGINT AS host_count
FROM tf WHERE game_on = 'Yes'
GROUP BY league_id, timeframe, venue
