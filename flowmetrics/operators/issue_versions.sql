WITH items AS (
  SELECT field_id, arg_min(c, c.loaded_at) AS c FROM changelog c
  WHERE field_id IN ('status', 'priority', 'assignee', 'summary') GROUP BY change_id, field_id
),
ordered AS (
  SELECT field_id, c.issue_id AS id, c.from_string AS old, c.to_string AS new, c.created AS since,
    lead(c.created) OVER w AS until, row_number() OVER w AS seq
  FROM items WINDOW w AS (PARTITION BY field_id, c.issue_id ORDER BY c.created, c.change_id)
),
held AS (
  SELECT id, field_id, new AS value, since, coalesce(until, TIMESTAMPTZ 'infinity') AS until FROM ordered
  UNION ALL SELECT id, field_id, old, TIMESTAMPTZ '-infinity', since FROM ordered WHERE seq = 1
  UNION ALL
  SELECT s.id, s.field_id, s.value, TIMESTAMPTZ '-infinity', TIMESTAMPTZ 'infinity' FROM (
    SELECT id, 'status' AS field_id, status AS value FROM issues
    UNION ALL SELECT id, 'priority', priority FROM issues
    UNION ALL SELECT id, 'summary', summary FROM issues
    UNION ALL SELECT i.id, 'assignee', u.name FROM issues i LEFT JOIN tracker_users u ON u.key = i.assignee_key
  ) s ANTI JOIN ordered o ON o.id = s.id AND o.field_id = s.field_id
),
instants AS (
  SELECT id, created AS moment FROM issues
  UNION SELECT o.id, o.since FROM ordered o JOIN issues i ON i.id = o.id AND o.since > i.created
),
states AS (
  SELECT a.id, a.moment, s.value AS status, p.value AS priority, u.value AS assignee, t.value AS summary
  FROM instants a
  JOIN held s ON s.id = a.id AND s.field_id = 'status' AND s.since <= a.moment AND a.moment < s.until
  JOIN held p ON p.id = a.id AND p.field_id = 'priority' AND p.since <= a.moment AND a.moment < p.until
  JOIN held u ON u.id = a.id AND u.field_id = 'assignee' AND u.since <= a.moment AND a.moment < u.until
  JOIN held t ON t.id = a.id AND t.field_id = 'summary' AND t.since <= a.moment AND a.moment < t.until
),
compared AS (
  SELECT *, row_number() OVER w = 1
    OR status IS DISTINCT FROM lag(status) OVER w OR priority IS DISTINCT FROM lag(priority) OVER w
    OR assignee IS DISTINCT FROM lag(assignee) OVER w OR summary IS DISTINCT FROM lag(summary) OVER w AS begins
  FROM states WINDOW w AS (PARTITION BY id ORDER BY moment)
)
SELECT c.id, i.key, (row_number() OVER w)::INTEGER AS version, c.status, c.priority, c.assignee, c.summary,
  c.moment AS valid_from, lead(c.moment) OVER w AS valid_to
FROM compared c JOIN issues i ON i.id = c.id WHERE begins
WINDOW w AS (PARTITION BY c.id ORDER BY c.moment)
