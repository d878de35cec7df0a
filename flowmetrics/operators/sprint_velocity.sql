WITH m AS (
  SELECT DISTINCT s.name, i.id, i.status, i.done, (CASE
    WHEN list_contains(labels, 'XL') OR list_contains(labels, 'xl') THEN 8
    WHEN list_contains(labels, 'L') OR list_contains(labels, 'l') THEN 5
    WHEN list_contains(labels, 'M') OR list_contains(labels, 'm') THEN 3
    WHEN list_contains(labels, 'S') OR list_contains(labels, 's') THEN 2
    WHEN list_contains(labels, 'XS') OR list_contains(labels, 'xs') THEN 1 END) AS sp, s.start_at, s.completed_at
  FROM sprints s JOIN (SELECT i.*, u.x FROM issues i, unnest(i.sprints) AS u(x)) i ON i.x = s.name
  WHERE s.state = 'closed'
)
SELECT s.name AS sprint, s.board, count(m.id) AS committed_issues, coalesce(sum(coalesce(m.sp, 0)), 0)::BIGINT AS committed_points,
  count(m.id) FILTER (WHERE m.status = 'Done' AND m.done >= m.start_at AND m.done <= m.completed_at) AS completed_issues,
  coalesce(sum(coalesce(m.sp, 0)) FILTER (WHERE m.status = 'Done' AND m.done >= m.start_at AND m.done <= m.completed_at), 0)::BIGINT AS completed_points
FROM sprints s LEFT JOIN m ON m.name = s.name
WHERE s.state = 'closed'
GROUP BY s.name, s.board
