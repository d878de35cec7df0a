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
tis AS (
  SELECT issue_id,
    sum(CASE WHEN to_string = 'In Progress' THEN coalesce(d, 0) END) AS in_progress_days,
    sum(CASE WHEN to_string = 'In Review' THEN coalesce(d, 0) END) AS in_review_days,
    sum(CASE WHEN to_string = 'Reporter Review' THEN coalesce(d, 0) END) AS reporter_review_days
  FROM (
    SELECT c.issue_id, c.to_string,
      round_even((epoch_us(lead(c.created) OVER (PARTITION BY c.issue_id ORDER BY c.created, c.change_id, c.loaded_at DESC))
        - epoch_us(c.created)) / 8640000.0, 0) / 10000.0 AS d
    FROM changelog c JOIN scoped s ON s.id = c.issue_id WHERE c.field_id = 'status'
  ) GROUP BY issue_id
),
r AS (
  SELECT s.assignee_key, s.status, s.done, t.in_progress_days, lt.lt_days,
    (s.done > TIMESTAMPTZ '2026-01-05 06:00:00+00' - INTERVAL 90 DAY AND s.done <= TIMESTAMPTZ '2026-01-05 06:00:00+00') AS recent
  FROM scoped s JOIN lt ON lt.id = s.id LEFT JOIN tis t ON t.issue_id = s.id
  WHERE s.assignee_key IS NOT NULL
)
SELECT r.assignee_key, u.name,
  count(*) FILTER (WHERE done IS NULL AND status <> 'Done') AS open_issues,
  count(*) FILTER (WHERE recent) AS done_90d,
  coalesce(sum(coalesce(in_progress_days, 0)) FILTER (WHERE recent), 0) AS in_progress_days_90d,
  median(lt_days) FILTER (WHERE recent) AS median_lt_days_90d
FROM r LEFT JOIN tracker_users u ON u.key = r.assignee_key
GROUP BY r.assignee_key, u.name
