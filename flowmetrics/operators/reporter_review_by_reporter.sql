WITH scoped AS (
  SELECT * FROM issues
  WHERE project_key = 'BC'
    AND status IS NOT NULL AND status <> 'Canceled'
    AND issue_type IS NOT NULL AND issue_type NOT IN ('Epic', 'История')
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
)
SELECT s.reporter_key, u.name AS reporter, count(*) AS issues, sum(t.reporter_review_days) AS total_days,
  median(t.reporter_review_days) AS median_days, max(t.reporter_review_days) AS max_days
FROM scoped s JOIN tis t ON t.issue_id = s.id LEFT JOIN tracker_users u ON u.key = s.reporter_key
WHERE t.reporter_review_days IS NOT NULL
GROUP BY s.reporter_key, u.name
