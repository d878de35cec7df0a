WITH scoped AS (
  SELECT * FROM issues
  WHERE project_key = 'BC'
    AND status IS NOT NULL AND status <> 'Canceled'
    AND issue_type IS NOT NULL AND issue_type NOT IN ('Epic', 'История')
),
items AS (
  SELECT unnest(arg_min(c, c.loaded_at)) FROM changelog c GROUP BY c.change_id, c.field_id
),
st AS (SELECT * FROM items WHERE field_id = 'status' AND issue_id IN (SELECT id FROM scoped)),
days AS (
  SELECT CAST(unnest(generate_series(
    (SELECT min(CAST(created AT TIME ZONE 'UTC' AS DATE)) FROM scoped)::TIMESTAMP,
    TIMESTAMP '2026-01-05', INTERVAL 1 DAY)) AS DATE) AS day
),
firsts AS (SELECT issue_id, arg_min_null(from_string, (created, change_id)) AS first_from FROM st GROUP BY issue_id),
grid AS (
  SELECT d.day, s.id, s.status FROM days d JOIN scoped s ON CAST(s.created AT TIME ZONE 'UTC' AS DATE) <= d.day
),
at_end AS (
  SELECT g.day, g.id, g.status, arg_max_null(i.to_string, (i.created, i.change_id)) AS last_to, count(i.issue_id) AS n
  FROM grid g LEFT JOIN st i ON i.issue_id = g.id AND CAST(i.created AT TIME ZONE 'UTC' AS DATE) <= g.day
  GROUP BY g.day, g.id, g.status
)
SELECT a.day, CASE WHEN a.n > 0 THEN a.last_to WHEN f.issue_id IS NOT NULL THEN f.first_from ELSE a.status END AS status,
  count(*) AS issues
FROM at_end a LEFT JOIN firsts f ON f.issue_id = a.id
GROUP BY ALL
