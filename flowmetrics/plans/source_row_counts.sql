WITH scoped AS (
  SELECT id FROM issues
  WHERE project_key = 'BC'
    AND status IS NOT NULL AND status <> 'Canceled'
    AND issue_type IS NOT NULL AND issue_type NOT IN ('Epic', 'История')
)
SELECT 'issues' AS source, (SELECT count(*) FROM issues) AS rows_read, (SELECT count(*) FROM scoped) AS rows_kept
UNION ALL
SELECT 'changelog', (SELECT count(*) FROM changelog),
  (SELECT count(*) FROM changelog c JOIN scoped s ON s.id = c.issue_id WHERE c.field_id = 'status')
UNION ALL
SELECT 'tracker_users', (SELECT count(*) FROM tracker_users), (SELECT count(*) FROM tracker_users)
UNION ALL
SELECT 'components', (SELECT count(*) FROM components), (SELECT count(*) FROM components)
