-- Facts tagged with every timeframe they fall in: current year from the
-- league's season start, previous year the twelve months before, all data.
, tf AS (
  SELECT 'Current Year' AS timeframe, f.*
  FROM facts f JOIN leagues l ON l.league_id = f.league_id
  WHERE f.game_date >= l.season_start
  UNION ALL
  SELECT 'Previous Year' AS timeframe, f.*
  FROM facts f JOIN leagues l ON l.league_id = f.league_id
  WHERE f.game_date >= CAST(l.season_start - INTERVAL 12 MONTH AS DATE) AND f.game_date < l.season_start
  UNION ALL
  SELECT 'All Data' AS timeframe, f.* FROM facts f
)
