WITH items AS (
  SELECT unnest(arg_min(c, c.loaded_at)) FROM changelog c GROUP BY c.change_id, c.field_id
)
SELECT i.change_id, i.field_id, i.issue_id,
  CASE
    WHEN s.id IS NULL THEN 'orphan'
    WHEN i.created < s.created THEN 'before_created'
    WHEN i.field_id = 'status' AND (i.from_string IS NULL OR i.to_string IS NULL) THEN 'null_value'
    WHEN i.field_id = 'status' AND (
      i.from_string NOT IN ('Backlog', 'To Do', 'In Progress', 'In Review', 'Reporter Review', 'Blocked', 'Done', 'Canceled')
      OR i.to_string NOT IN ('Backlog', 'To Do', 'In Progress', 'In Review', 'Reporter Review', 'Blocked', 'Done', 'Canceled'))
      THEN 'unknown_status'
  END AS reason
FROM items i LEFT JOIN issues s ON s.id = i.issue_id
WHERE reason IS NOT NULL
