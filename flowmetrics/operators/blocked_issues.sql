WITH scoped AS (
  SELECT * FROM issues
  WHERE project_key = 'BC'
    AND status IS NOT NULL AND status <> 'Canceled'
    AND issue_type IS NOT NULL AND issue_type NOT IN ('Epic', 'История')
),
items AS (SELECT unnest(arg_min(c, c.loaded_at)) FROM changelog c GROUP BY c.change_id, c.field_id),
entries AS (
  SELECT issue_id, max(created) AS blocked_since, count(*) AS n
  FROM items WHERE field_id = 'status' AND to_string = 'Blocked' GROUP BY issue_id
)
SELECT s.key, s.assignee_key, e.blocked_since,
  round_even((epoch_us(TIMESTAMPTZ '2026-01-05 06:00:00+00') - epoch_us(e.blocked_since)) / 864000000.0, 0) / 100.0 AS blocked_days,
  coalesce(e.n, 0)::INTEGER AS times_blocked
FROM scoped s LEFT JOIN entries e ON e.issue_id = s.id
WHERE s.status = 'Blocked' AND s.done IS NULL
