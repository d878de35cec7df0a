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
entries AS (
  SELECT s.key, s.id, i.to_string, i.created AS a,
    lead(i.created, 1, TIMESTAMPTZ '2026-01-05 06:00:00+00') OVER (PARTITION BY s.id ORDER BY i.created, i.change_id) AS b
  FROM items i JOIN scoped s ON s.id = i.issue_id WHERE i.field_id = 'status'
),
months AS (
  SELECT m, m + INTERVAL 1 MONTH AS n
  FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) AS g(m)
)
SELECT e.key, t.team, strftime(m, '%Y-%m') AS month,
  sum(epoch_us(least(b AT TIME ZONE 'UTC', n)) - epoch_us(greatest(a AT TIME ZONE 'UTC', m))) / 86400000000.0 AS days
FROM entries e JOIN issue_team t USING (id)
JOIN months ON a AT TIME ZONE 'UTC' < n AND b AT TIME ZONE 'UTC' > m
WHERE e.to_string = 'Blocked' AND b > a
GROUP BY ALL
