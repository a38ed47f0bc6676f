-- with: facts
, pd AS (SELECT DISTINCT league_id, game_date FROM facts WHERE game_on = 'Yes'),
h AS (
  SELECT league_id, venue, count(DISTINCT game_date) AS hosted, max(game_date) AS last_hosted
  FROM facts WHERE game_on = 'Yes' AND venue IS NOT NULL GROUP BY league_id, venue
)
SELECT h.league_id, h.venue, h.hosted::BIGINT AS hosted, h.last_hosted,
  (SELECT count(*) FROM pd WHERE pd.league_id = h.league_id AND pd.game_date > h.last_hosted)::BIGINT AS games_since
FROM h
