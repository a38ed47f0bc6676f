SELECT league_id, source, game_date, min(loaded_at) AS loaded,
  (CAST(min(loaded_at) AS DATE) - game_date)::INTEGER AS delay_days
FROM roster_lines GROUP BY league_id, source, game_date
HAVING min(loaded_at) > CAST(game_date + 7 AS TIMESTAMP)
