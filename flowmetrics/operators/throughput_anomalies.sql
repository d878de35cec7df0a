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
weekly AS (
  SELECT t.team, c.start_week_dt AS week_start, count(DISTINCT f.id) AS issues
  FROM fin f JOIN calendar c ON c.dt = CAST(f.done AT TIME ZONE 'UTC' AS DATE) JOIN issue_team t ON t.id = f.id
  GROUP BY ALL
),
spans AS (SELECT team, min(week_start) AS a, max(week_start) AS b FROM weekly GROUP BY team),
grid AS (SELECT team, CAST(unnest(generate_series(a::TIMESTAMP, b::TIMESTAMP, INTERVAL 7 DAY)) AS DATE) AS week_start FROM spans),
series AS (
  SELECT g.team, g.week_start, coalesce(w.issues, 0)::DOUBLE AS issues
  FROM grid g LEFT JOIN weekly w ON w.team IS NOT DISTINCT FROM g.team AND w.week_start = g.week_start
),
hist AS (
  SELECT a.team, a.week_start, a.issues, list(b.issues) AS prev, count(b.issues) AS n
  FROM series a JOIN series b ON b.team IS NOT DISTINCT FROM a.team
    AND b.week_start < a.week_start AND b.week_start >= a.week_start - INTERVAL 84 DAY
  GROUP BY a.team, a.week_start, a.issues
),
base AS (SELECT *, list_median(prev) AS baseline FROM hist WHERE n = 12),
mads AS (SELECT *, list_median(list_transform(prev, lambda x: abs(x - baseline))) AS mad FROM base)
SELECT team, week_start, issues::BIGINT AS issues, baseline, mad,
  CASE WHEN issues > baseline THEN 'high' ELSE 'low' END AS direction
FROM mads WHERE abs(issues - baseline) > 3 * greatest(mad, 1)
