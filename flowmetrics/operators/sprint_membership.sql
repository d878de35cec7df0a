WITH listed AS (
  SELECT i.id, i.key, i.sprints, u.s AS sprint FROM issues i, unnest(i.sprints) AS u(s) WHERE u.s IS NOT NULL
),
firsts AS (SELECT DISTINCT id, key, sprint, sprints FROM listed)
SELECT f.sprint, f.id, f.key, list_position(f.sprints, f.sprint)::INTEGER AS position,
  list_position(f.sprints, f.sprint) = len(f.sprints) AS is_last,
  EXISTS (SELECT 1 FROM sprints s WHERE s.name = f.sprint) AS known
FROM firsts f
