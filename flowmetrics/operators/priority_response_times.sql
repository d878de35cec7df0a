WITH scoped AS (
  SELECT * FROM issues
  WHERE project_key = 'BC'
    AND status IS NOT NULL AND status <> 'Canceled'
    AND issue_type IS NOT NULL AND issue_type NOT IN ('Epic', 'История')
),
lt AS (
  SELECT s.id, s.key,
    round_even((epoch_us(coalesce(s.done, TIMESTAMPTZ '2026-01-05 06:00:00+00')) - epoch_us(s.created)) / 864000000.0, 0) / 100.0 AS lt_days,
    round_even((epoch_us(coalesce(s.done, TIMESTAMPTZ '2026-01-05 06:00:00+00')) - epoch_us(b.cs)) / 864000000.0, 0) / 100.0 AS ct_days
  FROM scoped s LEFT JOIN (
    SELECT issue_id, min(created) AS cs FROM changelog WHERE field_id = 'status' AND from_string = 'Backlog' GROUP BY issue_id
  ) b ON b.issue_id = s.id
),
f AS (SELECT issue_id, min(created) AS fc FROM changelog WHERE field_id = 'status' GROUP BY issue_id),
r AS (
  SELECT s.priority, s.status, s.done, lt.lt_days,
    round_even((epoch_us(f.fc) - epoch_us(s.created)) / 36000000.0, 0) / 100.0 AS response_hours
  FROM scoped s JOIN lt ON lt.id = s.id LEFT JOIN f ON f.issue_id = s.id
)
SELECT priority, count(*) AS issues, median(response_hours) AS median_response_hours,
  count(*) FILTER (WHERE status = 'Done' AND done IS NOT NULL) AS resolved,
  median(lt_days) FILTER (WHERE status = 'Done' AND done IS NOT NULL) AS median_resolution_days,
  count(*) FILTER (WHERE done IS NULL AND status <> 'Done') AS open
FROM r GROUP BY priority
