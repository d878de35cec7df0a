WITH scoped AS (
  SELECT * FROM issues
  WHERE project_key = 'BC'
    AND status IS NOT NULL AND status <> 'Canceled'
    AND issue_type IS NOT NULL AND issue_type NOT IN ('Epic', 'История')
),
exploded AS (
  SELECT s.*, unnest(s.components) AS component_id FROM scoped s
),
epics AS (SELECT key, summary FROM issues WHERE issue_type = 'Epic')
SELECT e.key, e.epic, ep.summary AS epic_name, e.issue_type, a.name AS assignee, r.name AS reporter,
       c.name AS component, e.status, e.sprints, e.labels, e.created AS issue_created,
       coalesce(e.done, TIMESTAMPTZ '2026-01-05 06:00:00+00') AS done_or_now, e.done
FROM exploded e
LEFT JOIN components c ON c.id = e.component_id
LEFT JOIN tracker_users a ON a.key = e.assignee_key
LEFT JOIN tracker_users r ON r.key = e.reporter_key
LEFT JOIN epics ep ON ep.key = e.epic
