SELECT id, key
FROM issues
WHERE project_key = 'BC'
  AND status IS NOT NULL AND status <> 'Canceled'
  AND issue_type IS NOT NULL AND issue_type NOT IN ('Epic', 'История')
