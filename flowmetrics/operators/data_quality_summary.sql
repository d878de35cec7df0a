WITH items AS (
  SELECT unnest(arg_min(c, c.loaded_at)) FROM changelog c GROUP BY c.change_id, c.field_id
),
sizes(label, pts) AS (VALUES ('XS', 1), ('xs', 1), ('S', 2), ('s', 2), ('M', 3), ('m', 3), ('L', 5), ('l', 5), ('XL', 8), ('xl', 8)),
issue_problems AS (
  SELECT id, 'null_status' AS rule FROM issues WHERE status IS NULL
  UNION ALL SELECT id, 'null_type' FROM issues WHERE issue_type IS NULL
  UNION ALL SELECT id, 'odd_status' FROM issues
    WHERE status IS NOT NULL AND status NOT IN ('Backlog', 'To Do', 'In Progress', 'In Review', 'Reporter Review', 'Blocked', 'Done', 'Canceled')
  UNION ALL SELECT id, 'done_before_created' FROM issues WHERE done < created
  UNION ALL SELECT DISTINCT i.id, 'unknown_component' FROM issues i, unnest(i.components) AS u(cid)
    WHERE u.cid IS NULL OR u.cid NOT IN (SELECT id FROM components)
  UNION ALL SELECT id, 'unknown_epic' FROM issues WHERE epic IS NOT NULL AND epic NOT IN (SELECT key FROM issues)
  UNION ALL SELECT id, 'unknown_assignee' FROM issues
    WHERE assignee_key IS NOT NULL AND assignee_key NOT IN (SELECT key FROM tracker_users)
  UNION ALL SELECT i.id, 'size_conflict' FROM issues i, unnest(i.labels) AS u(label)
    JOIN sizes z ON z.label = u.label GROUP BY i.id HAVING count(DISTINCT z.pts) > 1
),
change_problems AS (
  SELECT CASE
    WHEN s.id IS NULL THEN 'orphan'
    WHEN i.created < s.created THEN 'before_created'
    WHEN i.field_id = 'status' AND (i.from_string IS NULL OR i.to_string IS NULL) THEN 'null_value'
    WHEN i.field_id = 'status' AND (
      i.from_string NOT IN ('Backlog', 'To Do', 'In Progress', 'In Review', 'Reporter Review', 'Blocked', 'Done', 'Canceled')
      OR i.to_string NOT IN ('Backlog', 'To Do', 'In Progress', 'In Review', 'Reporter Review', 'Blocked', 'Done', 'Canceled'))
      THEN 'unknown_status'
  END AS rule
  FROM items i LEFT JOIN issues s ON s.id = i.issue_id
),
counts AS (
  SELECT 'issues' AS table_name, rule, count(*) AS rows FROM issue_problems GROUP BY rule
  UNION ALL SELECT 'changelog', rule, count(*) FROM change_problems WHERE rule IS NOT NULL GROUP BY rule
  UNION ALL SELECT 'changelog', 'repeated', (SELECT count(*) FROM changelog) - (SELECT count(*) FROM items)
  UNION ALL SELECT 'changelog', 'late', count(*) FROM items WHERE epoch_us(loaded_at) - epoch_us(created) > 86400000000
)
SELECT table_name, rule, rows FROM counts WHERE rows > 0
