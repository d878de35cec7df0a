WITH scoped AS (
  SELECT id, key FROM issues
  WHERE project_key = 'BC'
    AND status IS NOT NULL AND status <> 'Canceled'
    AND issue_type IS NOT NULL AND issue_type NOT IN ('Epic', 'История')
),
tr AS (
  SELECT s.key, c.to_string, c.created,
    lead(c.created) OVER (PARTITION BY c.issue_id ORDER BY c.created, c.change_id, c.loaded_at DESC) AS ended
  FROM changelog c JOIN scoped s ON s.id = c.issue_id
  WHERE c.field_id = 'status'
),
iv AS (
  SELECT key, to_string,
    round_even((epoch_us(ended) - epoch_us(created)) / 8640000.0, 0) / 10000.0 AS d
  FROM tr
)
SELECT key,
  sum(CASE WHEN to_string = 'To Do' THEN coalesce(d, 0) END) AS to_do_days,
  sum(CASE WHEN to_string = 'In Progress' THEN coalesce(d, 0) END) AS in_progress_days,
  sum(CASE WHEN to_string = 'In Review' THEN coalesce(d, 0) END) AS in_review_days,
  sum(CASE WHEN to_string = 'Reporter Review' THEN coalesce(d, 0) END) AS reporter_review_days
FROM iv GROUP BY key
