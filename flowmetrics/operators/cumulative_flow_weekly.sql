WITH scoped AS (
  SELECT * FROM issues
  WHERE project_key = 'BC'
    AND status IS NOT NULL AND status <> 'Canceled'
    AND issue_type IS NOT NULL AND issue_type NOT IN ('Epic', 'История')
),
items AS (
  SELECT unnest(arg_min(c, c.loaded_at)) FROM changelog c GROUP BY c.change_id, c.field_id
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
st AS (SELECT * FROM items WHERE field_id = 'status' AND issue_id IN (SELECT id FROM scoped)),
bounds AS (
  SELECT (SELECT end_week_dt FROM calendar WHERE dt = (SELECT min(CAST(created AT TIME ZONE 'UTC' AS DATE)) FROM scoped)) AS lo,
         (SELECT end_week_dt FROM calendar WHERE dt = DATE '2026-01-05') AS hi
),
weeks AS (SELECT DISTINCT end_week_dt AS week_end FROM calendar, bounds WHERE end_week_dt BETWEEN lo AND hi),
firsts AS (SELECT issue_id, arg_min_null(from_string, (created, change_id)) AS first_from FROM st GROUP BY issue_id),
grid AS (
  SELECT w.week_end, s.id, s.status FROM weeks w JOIN scoped s ON CAST(s.created AT TIME ZONE 'UTC' AS DATE) <= w.week_end
),
at_end AS (
  SELECT g.week_end, g.id, g.status, arg_max_null(i.to_string, (i.created, i.change_id)) AS last_to, count(i.issue_id) AS n
  FROM grid g LEFT JOIN st i ON i.issue_id = g.id AND CAST(i.created AT TIME ZONE 'UTC' AS DATE) <= g.week_end
  GROUP BY g.week_end, g.id, g.status
)
SELECT a.week_end, t.team,
  CASE WHEN a.n > 0 THEN a.last_to WHEN f.issue_id IS NOT NULL THEN f.first_from ELSE a.status END AS status,
  count(*) AS issues
FROM at_end a LEFT JOIN firsts f ON f.issue_id = a.id JOIN issue_team t ON t.id = a.id
GROUP BY ALL
