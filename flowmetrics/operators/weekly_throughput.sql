WITH scoped AS (
  SELECT * FROM issues
  WHERE project_key = 'BC'
    AND status IS NOT NULL AND status <> 'Canceled'
    AND issue_type IS NOT NULL AND issue_type NOT IN ('Epic', 'История')
),
team_of(name, team) AS (VALUES
  ('КС', 'core'), ('Маркетинг', 'core'), ('Финансы', 'core'), ('Стратегия', 'core'), ('Core', 'core'),
  ('HR', 'core'), ('БЮ Коммерческая', 'core'), ('Модерация', 'core'), ('МСФО', 'core'),
  ('Топ-менеджмент и СД', 'core'), ('math', 'core'), ('Исследователи', 'core'),
  ('B2B Marketing', 'sales'), ('Вторичка', 'sales'), ('SMB', 'sales'), ('Newbuilding', 'sales'),
  ('Продажи', 'sales'), ('Countryside', 'sales')
),
named_teams AS (
  SELECT DISTINCT s.id, t.team
  FROM scoped s, unnest(s.components) AS u(cid)
  JOIN components c ON c.id = u.cid JOIN team_of t ON t.name = c.name
),
issue_team AS (
  SELECT id, team FROM named_teams
  UNION ALL SELECT id, NULL FROM scoped WHERE id NOT IN (SELECT id FROM named_teams)
),
fin AS (SELECT * FROM scoped WHERE status = 'Done' AND done IS NOT NULL),
sp AS (
  SELECT id, CASE
    WHEN list_contains(labels, 'XL') OR list_contains(labels, 'xl') THEN 8
    WHEN list_contains(labels, 'L') OR list_contains(labels, 'l') THEN 5
    WHEN list_contains(labels, 'M') OR list_contains(labels, 'm') THEN 3
    WHEN list_contains(labels, 'S') OR list_contains(labels, 's') THEN 2
    WHEN list_contains(labels, 'XS') OR list_contains(labels, 'xs') THEN 1 END AS sp
  FROM fin
)
SELECT t.team, c.start_week_dt AS week_start, count(DISTINCT f.id) AS issues, sum(coalesce(sp.sp, 0))::BIGINT AS story_points
FROM fin f JOIN calendar c ON c.dt = CAST(f.done AT TIME ZONE 'UTC' AS DATE)
JOIN issue_team t ON t.id = f.id JOIN sp ON sp.id = f.id
GROUP BY ALL
