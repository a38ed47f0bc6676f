SELECT DISTINCT 'winner' AS rule, league_id, source, game_date, CAST(NULL AS VARCHAR) AS player, big_cash AS value
FROM roster_lines
WHERE game_on = 'Yes' AND (big_cash IS NULL OR trim(big_cash, ' ' || chr(9) || chr(10) || chr(13)) = '')
