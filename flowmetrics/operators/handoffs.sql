WITH scoped AS (
  SELECT * FROM issues
  WHERE project_key = 'BC'
    AND status IS NOT NULL AND status <> 'Canceled'
    AND issue_type IS NOT NULL AND issue_type NOT IN ('Epic', 'История')
),
items AS (
  SELECT unnest(arg_min(c, c.loaded_at)) FROM changelog c GROUP BY c.change_id, c.field_id
),
a AS (SELECT * FROM items WHERE field_id = 'assignee')
SELECT s.key, count(a.issue_id)::INTEGER AS reassignments, count(DISTINCT a.to_string)::INTEGER AS distinct_assignees,
  count(a.issue_id) FILTER (WHERE a.to_string IS NULL)::INTEGER AS unassigned
FROM scoped s LEFT JOIN a ON a.issue_id = s.id
GROUP BY s.key
