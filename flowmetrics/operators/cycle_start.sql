SELECT i.key, min(c.created) AS cycle_start
FROM changelog c JOIN issues i ON i.id = c.issue_id
WHERE i.project_key = 'BC'
  AND i.status IS NOT NULL AND i.status <> 'Canceled'
  AND i.issue_type IS NOT NULL AND i.issue_type NOT IN ('Epic', 'История')
  AND c.field_id = 'status' AND c.from_string = 'Backlog'
GROUP BY i.key
