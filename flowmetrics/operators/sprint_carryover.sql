WITH mem AS (
  SELECT DISTINCT i.id, s.name, s.board, s.start_at
  FROM issues i, unnest(i.sprints) AS u(x) JOIN sprints s ON s.name = u.x
),
flag AS (
  SELECT a.name, a.board, a.id,
    EXISTS (SELECT 1 FROM mem b WHERE b.id = a.id AND b.board = a.board AND b.start_at > a.start_at) AS carried
  FROM mem a
)
SELECT name AS sprint, board, count(*) AS members, count(*) FILTER (WHERE carried) AS carried_over,
  round_even(count(*) FILTER (WHERE carried) / count(*), 4) AS carry_rate
FROM flag GROUP BY name, board
