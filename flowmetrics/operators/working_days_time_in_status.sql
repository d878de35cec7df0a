WITH scoped AS (
  SELECT * FROM issues
  WHERE project_key = 'BC'
    AND status IS NOT NULL AND status <> 'Canceled'
    AND issue_type IS NOT NULL AND issue_type NOT IN ('Epic', 'История')
),
items AS (SELECT unnest(arg_min(c, c.loaded_at)) FROM changelog c GROUP BY c.change_id, c.field_id),
visits AS (
  SELECT s.key, i.to_string AS status, CAST(i.created AT TIME ZONE 'UTC' AS DATE) AS a,
    CAST(lead(i.created) OVER (PARTITION BY i.issue_id ORDER BY i.created, i.change_id) AT TIME ZONE 'UTC' AS DATE) AS b
  FROM items i JOIN scoped s ON s.id = i.issue_id WHERE i.field_id = 'status'
),
work AS (SELECT dt FROM calendar WHERE day_type = 'working'),
stays AS (
  SELECT key, status,
    CASE WHEN b IS NULL THEN NULL
         WHEN b >= a THEN (SELECT count(*) FROM work WHERE dt > a AND dt <= b)
         ELSE -(SELECT count(*) FROM work WHERE dt > b AND dt <= a) END AS d
  FROM visits
)
SELECT key,
  sum(CASE WHEN status = 'To Do' THEN coalesce(d, 0) END)::INTEGER AS to_do_work_days,
  sum(CASE WHEN status = 'In Progress' THEN coalesce(d, 0) END)::INTEGER AS in_progress_work_days,
  sum(CASE WHEN status = 'In Review' THEN coalesce(d, 0) END)::INTEGER AS in_review_work_days,
  sum(CASE WHEN status = 'Reporter Review' THEN coalesce(d, 0) END)::INTEGER AS reporter_review_work_days
FROM stays GROUP BY key
