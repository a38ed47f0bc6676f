WITH rules AS (SELECT DISTINCT league_id, rule_no, from_name, to_name FROM aliases),
league_rules AS (
  SELECT league_id, list(struct_pack(f := from_name, t := to_name) ORDER BY rule_no) AS rl
  FROM rules GROUP BY league_id
),
x AS (
  SELECT league_id, game_date, venue, game_on, trim(player, ' ' || chr(9) || chr(10) || chr(13)) AS player, attend, eat,
         trim(big_cash, ' ' || chr(9) || chr(10) || chr(13)) AS big_cash
  FROM roster_lines
)
SELECT x.league_id, x.game_date,
  CASE WHEN r.rl IS NULL THEN x.venue ELSE list_reduce(r.rl, lambda acc, e: CASE WHEN acc = e.f THEN e.t ELSE acc END, x.venue) END AS venue,
  x.game_on,
  CASE WHEN r.rl IS NULL THEN x.player ELSE list_reduce(r.rl, lambda acc, e: CASE WHEN acc = e.f THEN e.t ELSE acc END, x.player) END AS player,
  x.attend, x.eat,
  CASE WHEN r.rl IS NULL THEN x.big_cash ELSE list_reduce(r.rl, lambda acc, e: CASE WHEN acc = e.f THEN e.t ELSE acc END, x.big_cash) END AS big_cash
FROM x LEFT JOIN league_rules r ON r.league_id = x.league_id
