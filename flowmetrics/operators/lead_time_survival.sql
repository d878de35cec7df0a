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
aged AS (
  SELECT team, issue_type, done IS NOT NULL AS is_done,
    greatest((epoch_us(coalesce(done, TIMESTAMPTZ '2026-01-05 06:00:00+00')) - epoch_us(created)) // 86400000000, 0)::INT AS day
  FROM scoped JOIN issue_team USING (id)
),
ends AS (
  SELECT team, issue_type, day, count(*) AS finished FROM aged WHERE is_done GROUP BY ALL
),
risk AS (
  SELECT e.team, e.issue_type, e.day, e.finished, count(*) AS at_risk
  FROM ends e JOIN aged a ON a.team IS NOT DISTINCT FROM e.team AND a.issue_type = e.issue_type AND a.day >= e.day
  GROUP BY ALL
)
SELECT team, issue_type, day, at_risk, finished,
  product(1 - finished / at_risk) OVER (PARTITION BY team, issue_type ORDER BY day) AS unfinished_share
FROM risk
