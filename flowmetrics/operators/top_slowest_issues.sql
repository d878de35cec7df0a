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
lt AS (
  SELECT s.id, s.key,
    round_even((epoch_us(coalesce(s.done, TIMESTAMPTZ '2026-01-05 06:00:00+00')) - epoch_us(s.created)) / 864000000.0, 0) / 100.0 AS lt_days,
    round_even((epoch_us(coalesce(s.done, TIMESTAMPTZ '2026-01-05 06:00:00+00')) - epoch_us(b.cs)) / 864000000.0, 0) / 100.0 AS ct_days
  FROM scoped s LEFT JOIN (
    SELECT issue_id, min(created) AS cs FROM changelog WHERE field_id = 'status' AND from_string = 'Backlog' GROUP BY issue_id
  ) b ON b.issue_id = s.id
),
c AS (
  SELECT t.team, s.key, lt.ct_days, s.status FROM scoped s JOIN lt ON lt.id = s.id JOIN named_teams t ON t.id = s.id
  WHERE lt.ct_days IS NOT NULL
),
r AS (SELECT *, row_number() OVER (PARTITION BY team ORDER BY ct_days DESC, key) AS rank FROM c)
SELECT team, rank::INTEGER AS rank, key, ct_days, status FROM r WHERE rank <= 10
