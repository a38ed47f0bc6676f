WITH RECURSIVE rules AS (SELECT DISTINCT league_id, rule_no, from_name, to_name FROM aliases),
edges AS (SELECT league_id, from_name, arg_max(to_name, rule_no) AS to_name FROM rules GROUP BY league_id, from_name),
walk(league_id, start, cur, steps, seen, looped) AS (
  SELECT league_id, from_name, from_name, 0, [from_name], false FROM edges
  UNION ALL
  SELECT w.league_id, w.start, e.to_name, w.steps + 1, list_append(w.seen, e.to_name), list_contains(w.seen, e.to_name)
  FROM walk w JOIN edges e ON e.league_id = w.league_id AND e.from_name = w.cur
  WHERE NOT w.looped
)
SELECT league_id, start AS from_name, arg_max(cur, steps) AS canonical, max(steps)::INTEGER AS steps, bool_or(looped) AS cyclic
FROM walk GROUP BY league_id, start
