WITH scoped AS (
  SELECT * FROM issues
  WHERE project_key = 'BC'
    AND status IS NOT NULL AND status <> 'Canceled'
    AND issue_type IS NOT NULL AND issue_type NOT IN ('Epic', 'История')
),
f AS (SELECT issue_id, min(created) AS first_change_at FROM changelog WHERE field_id = 'status' GROUP BY issue_id)
SELECT s.key, f.first_change_at,
  round_even((epoch_us(f.first_change_at) - epoch_us(s.created)) / 36000000.0, 0) / 100.0 AS response_hours
FROM scoped s LEFT JOIN f ON f.issue_id = s.id
