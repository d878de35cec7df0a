WITH s AS (SELECT * FROM sprints WHERE name = 'Core.S10'),
m AS (
  SELECT DISTINCT i.id, i.done, coalesce((CASE
    WHEN list_contains(labels, 'XL') OR list_contains(labels, 'xl') THEN 8
    WHEN list_contains(labels, 'L') OR list_contains(labels, 'l') THEN 5
    WHEN list_contains(labels, 'M') OR list_contains(labels, 'm') THEN 3
    WHEN list_contains(labels, 'S') OR list_contains(labels, 's') THEN 2
    WHEN list_contains(labels, 'XS') OR list_contains(labels, 'xs') THEN 1 END), 0) AS sp FROM issues i, unnest(i.sprints) AS u(x) WHERE u.x = 'Core.S10'
),
days AS (
  SELECT CAST(unnest(generate_series(CAST(start_at AT TIME ZONE 'UTC' AS DATE)::TIMESTAMP, CAST(end_at AT TIME ZONE 'UTC' AS DATE)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS day,
    CAST(start_at AT TIME ZONE 'UTC' AS DATE) AS first, CAST(end_at AT TIME ZONE 'UTC' AS DATE) - CAST(start_at AT TIME ZONE 'UTC' AS DATE) AS n
  FROM s
)
SELECT d.day,
  count(m.id) FILTER (WHERE m.done IS NULL OR CAST(m.done AT TIME ZONE 'UTC' AS DATE) > d.day) AS remaining_issues,
  coalesce(sum(m.sp) FILTER (WHERE m.done IS NULL OR CAST(m.done AT TIME ZONE 'UTC' AS DATE) > d.day), 0)::BIGINT AS remaining_points,
  (SELECT coalesce(sum(sp), 0) FROM m)::DOUBLE * (1 - (d.day - d.first)::DOUBLE / d.n) AS ideal_points
FROM days d LEFT JOIN m ON TRUE
GROUP BY d.day, d.first, d.n
