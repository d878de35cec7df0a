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
items AS (SELECT unnest(arg_min(c, c.loaded_at)) FROM changelog c GROUP BY c.change_id, c.field_id),
reopened AS (
  SELECT DISTINCT issue_id FROM items WHERE field_id = 'status' AND from_string = 'Done' AND to_string <> 'Done'
)
SELECT t.team, strftime(s.done AT TIME ZONE 'UTC', '%Y-%m') AS done_month, count(*) AS finished,
  count(r.issue_id) AS reopened, round_even(count(r.issue_id) / count(*), 4) AS reopen_rate
FROM scoped s JOIN issue_team t ON t.id = s.id LEFT JOIN reopened r ON r.issue_id = s.id
WHERE s.status = 'Done' AND s.done IS NOT NULL
GROUP BY ALL
