WITH scoped AS (
  SELECT id, key FROM issues
  WHERE project_key = 'BC'
    AND status IS NOT NULL AND status <> 'Canceled'
    AND issue_type IS NOT NULL AND issue_type NOT IN ('Epic', 'История')
),
rows AS (
  SELECT s.key, c.issue_id, c.change_id, c.from_string, c.to_string, c.created, c.loaded_at
  FROM changelog c JOIN scoped s ON s.id = c.issue_id
  WHERE c.field_id = 'status'
)
SELECT key, from_string, to_string, created AS log_created,
  (rank() OVER (PARTITION BY issue_id, from_string ORDER BY created))::INTEGER AS rank,
  lead(created) OVER (PARTITION BY issue_id ORDER BY created, change_id, loaded_at DESC) AS status_ended
FROM rows
