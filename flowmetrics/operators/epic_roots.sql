WITH RECURSIVE walk(key, cur, seen, depth, stop) AS (
  SELECT key, epic, [key], 1, NULL::VARCHAR FROM issues WHERE epic IS NOT NULL
  UNION ALL
  SELECT w.key, p.epic, list_append(w.seen, w.cur), w.depth + 1,
    NULL::VARCHAR
  FROM walk w JOIN issues p ON p.key = w.cur
  WHERE w.stop IS NULL AND NOT list_contains(w.seen, w.cur) AND p.epic IS NOT NULL
),
ends AS (
  SELECT w.key, w.cur, w.depth,
    CASE WHEN list_contains(w.seen, w.cur) THEN 'cycle'
         WHEN p.key IS NULL THEN 'broken'
         WHEN p.epic IS NULL THEN 'root' END AS stop
  FROM walk w LEFT JOIN issues p ON p.key = w.cur
)
SELECT key, CASE WHEN stop = 'root' THEN cur END AS root_key,
  CASE WHEN stop = 'root' THEN depth END::INTEGER AS depth,
  stop = 'broken' AS broken, stop = 'cycle' AS cycle
FROM ends WHERE stop IS NOT NULL
