WITH scoped AS (
  SELECT * FROM issues
  WHERE project_key = 'BC'
    AND status IS NOT NULL AND status <> 'Canceled'
    AND issue_type IS NOT NULL AND issue_type NOT IN ('Epic', 'История')
),
starts AS (
  SELECT issue_id, min(created) AS cs FROM changelog
  WHERE field_id = 'status' AND from_string = 'Backlog' GROUP BY issue_id
),
d AS (
  SELECT s.key,
    CAST(s.created AT TIME ZONE 'UTC' AS DATE) AS a,
    CAST(st.cs AT TIME ZONE 'UTC' AS DATE) AS c,
    CAST(coalesce(s.done, TIMESTAMPTZ '2026-01-05 06:00:00+00') AT TIME ZONE 'UTC' AS DATE) AS b
  FROM scoped s LEFT JOIN starts st ON st.issue_id = s.id
),
work AS (SELECT dt FROM calendar WHERE day_type = 'working')
SELECT key,
  CASE WHEN c IS NULL THEN NULL
       WHEN b >= c THEN (SELECT count(*) FROM work WHERE dt > c AND dt <= b)
       ELSE -(SELECT count(*) FROM work WHERE dt > b AND dt <= c) END::INTEGER AS ct_work_days,
  CASE WHEN b >= a THEN (SELECT count(*) FROM work WHERE dt > a AND dt <= b)
       ELSE -(SELECT count(*) FROM work WHERE dt > b AND dt <= a) END::INTEGER AS lt_work_days
FROM d
