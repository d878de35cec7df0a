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
visits AS (
  SELECT s.key, i.issue_id, i.change_id, i.from_string, i.to_string AS status, i.created AS entered_at,
    row_number() OVER (PARTITION BY i.issue_id ORDER BY i.created, i.change_id) AS seq,
    lead(i.created) OVER (PARTITION BY i.issue_id ORDER BY i.created, i.change_id) AS left_at,
    lag(i.created) OVER (PARTITION BY i.issue_id ORDER BY i.created, i.change_id) AS prev_at
  FROM items i JOIN scoped s ON s.id = i.issue_id WHERE i.field_id = 'status'
),
stays AS (
  SELECT issue_id, status, entered_at AT TIME ZONE 'UTC' AS a, coalesce(left_at, TIMESTAMPTZ '2026-01-05 06:00:00+00') AT TIME ZONE 'UTC' AS b
  FROM visits
),
pieces AS (
  SELECT issue_id, status, m, greatest(a, m) AS ps, least(b, m + INTERVAL 1 MONTH) AS pe
  FROM (SELECT *, unnest(generate_series(date_trunc('month', a), date_trunc('month', b), INTERVAL 1 MONTH)) AS m FROM stays WHERE b > a)
)
SELECT t.team, strftime(m, '%Y-%m') AS month, p.status, sum((epoch_us(pe) - epoch_us(ps)) / 86400000000.0) AS days,
  count(DISTINCT p.issue_id) AS issues
FROM pieces p JOIN issue_team t ON t.id = p.issue_id
WHERE pe > ps
GROUP BY ALL
