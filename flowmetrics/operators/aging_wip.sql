WITH scoped AS (
  SELECT * FROM issues
  WHERE project_key = 'BC'
    AND status IS NOT NULL AND status <> 'Canceled'
    AND issue_type IS NOT NULL AND issue_type NOT IN ('Epic', 'История')
),
lastc AS (
  SELECT issue_id, max(created) FILTER (WHERE field_id = 'status') AS st, max(created) AS anyc FROM changelog GROUP BY issue_id
)
SELECT s.key, s.status, s.assignee_key,
  round_even((epoch_us(TIMESTAMPTZ '2026-01-05 06:00:00+00') - epoch_us(s.created)) / 864000000.0, 0) / 100.0 AS age_days,
  round_even((epoch_us(TIMESTAMPTZ '2026-01-05 06:00:00+00') - epoch_us(l.st)) / 864000000.0, 0) / 100.0 AS status_age_days,
  round_even((epoch_us(TIMESTAMPTZ '2026-01-05 06:00:00+00') - epoch_us(l.anyc)) / 864000000.0, 0) / 100.0 AS idle_days
FROM scoped s LEFT JOIN lastc l ON l.issue_id = s.id
WHERE s.done IS NULL AND s.status <> 'Done'
