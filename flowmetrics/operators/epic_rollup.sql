WITH ch AS (
  SELECT epic, status, created, done, coalesce((CASE
    WHEN list_contains(labels, 'XL') OR list_contains(labels, 'xl') THEN 8
    WHEN list_contains(labels, 'L') OR list_contains(labels, 'l') THEN 5
    WHEN list_contains(labels, 'M') OR list_contains(labels, 'm') THEN 3
    WHEN list_contains(labels, 'S') OR list_contains(labels, 's') THEN 2
    WHEN list_contains(labels, 'XS') OR list_contains(labels, 'xs') THEN 1 END), 0) AS sp FROM issues
  WHERE epic IS NOT NULL AND (issue_type IS NULL OR issue_type <> 'Epic')
)
SELECT e.key AS epic_key, e.summary AS epic_name, count(ch.epic) AS children,
  count(ch.epic) FILTER (WHERE ch.status = 'Done') AS done_children,
  count(ch.epic) FILTER (WHERE ch.status = 'Canceled') AS canceled_children,
  coalesce(sum(ch.sp), 0)::BIGINT AS points,
  coalesce(sum(ch.sp) FILTER (WHERE ch.status = 'Done'), 0)::BIGINT AS done_points,
  min(ch.created) AS first_created, max(ch.done) AS last_done
FROM issues e LEFT JOIN ch ON ch.epic = e.key
WHERE e.issue_type = 'Epic'
GROUP BY e.key, e.summary
