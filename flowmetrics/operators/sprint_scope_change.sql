WITH items AS (
  SELECT unnest(arg_min(c, c.loaded_at)) FROM changelog c GROUP BY c.change_id, c.field_id
),
sp AS (
  SELECT issue_id, created,
    list_filter(string_split(coalesce(to_string, ''), ', '), lambda x: x <> '') AS t,
    list_filter(string_split(coalesce(from_string, ''), ', '), lambda x: x <> '') AS f
  FROM items WHERE field_id = 'Sprint'
),
moves AS (
  SELECT issue_id, created, u.x AS name, 1 AS added FROM sp, unnest(list_distinct(t)) AS u(x) WHERE NOT list_contains(f, u.x)
  UNION ALL
  SELECT issue_id, created, u.x, 0 FROM sp, unnest(list_distinct(f)) AS u(x) WHERE NOT list_contains(t, u.x)
)
SELECT s.name AS sprint,
  count(DISTINCT m.issue_id) FILTER (WHERE m.added = 1) AS added_after_start,
  count(DISTINCT m.issue_id) FILTER (WHERE m.added = 0) AS removed_after_start
FROM sprints s JOIN moves m ON m.name = s.name AND m.created > s.start_at AND m.created <= s.end_at
GROUP BY s.name
HAVING added_after_start > 0 OR removed_after_start > 0
