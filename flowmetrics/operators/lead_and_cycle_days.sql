WITH scoped AS (
  SELECT id, key, created, coalesce(done, TIMESTAMPTZ '2026-01-05 06:00:00+00') AS end_at FROM issues
  WHERE project_key = 'BC'
    AND status IS NOT NULL AND status <> 'Canceled'
    AND issue_type IS NOT NULL AND issue_type NOT IN ('Epic', 'История')
),
starts AS (
  SELECT issue_id, min(created) AS cycle_start FROM changelog
  WHERE field_id = 'status' AND from_string = 'Backlog' GROUP BY issue_id
)
SELECT s.key,
  round_even((epoch_us(s.end_at) - epoch_us(st.cycle_start)) / 864000000.0, 0) / 100.0 AS ct_days,
  round_even((epoch_us(s.end_at) - epoch_us(s.created)) / 864000000.0, 0) / 100.0 AS lt_days
FROM scoped s LEFT JOIN starts st ON st.issue_id = s.id
