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
fin AS (
  SELECT f.id, f.key, f.issue_type, f.done, (CASE
    WHEN list_contains(labels, 'XL') OR list_contains(labels, 'xl') THEN 8
    WHEN list_contains(labels, 'L') OR list_contains(labels, 'l') THEN 5
    WHEN list_contains(labels, 'M') OR list_contains(labels, 'm') THEN 3
    WHEN list_contains(labels, 'S') OR list_contains(labels, 's') THEN 2
    WHEN list_contains(labels, 'XS') OR list_contains(labels, 'xs') THEN 1 END)::INTEGER AS sp, t.team, lt.lt_days, lt.ct_days
  FROM scoped f JOIN issue_team t ON t.id = f.id JOIN lt ON lt.id = f.id
  WHERE f.status = 'Done' AND f.done IS NOT NULL
)
SELECT team, issue_type,
  CASE WHEN lt_days < 1 THEN '<1' WHEN lt_days < 3 THEN '1-3' WHEN lt_days < 7 THEN '3-7'
       WHEN lt_days < 14 THEN '7-14' WHEN lt_days < 30 THEN '14-30' ELSE '30+' END AS bucket,
  count(*) AS issues
FROM fin GROUP BY ALL
