WITH scoped AS (
  SELECT id, assignee_key FROM issues
  WHERE project_key = 'BC'
    AND status IS NOT NULL AND status <> 'Canceled'
    AND issue_type IS NOT NULL AND issue_type NOT IN ('Epic', 'История')
),
items AS (
  SELECT field_id, arg_min(c, c.loaded_at) AS c FROM changelog c
  WHERE field_id IN ('status', 'assignee') GROUP BY change_id, field_id
),
ordered AS (
  SELECT field_id, c.issue_id, c.from_string, c.to_string, epoch_us(c.created) AS since,
    lead(epoch_us(c.created)) OVER w AS until, row_number() OVER w AS seq
  FROM items JOIN scoped ON scoped.id = c.issue_id
  WINDOW w AS (PARTITION BY field_id, c.issue_id ORDER BY c.created, c.change_id)
),
stays AS (
  SELECT issue_id, since AS a, coalesce(until, epoch_us(TIMESTAMPTZ '2026-01-05 06:00:00+00')) AS b
  FROM ordered WHERE field_id = 'status' AND to_string = 'In Progress'
),
held AS (
  SELECT issue_id, to_string AS holder, since AS a, coalesce(until, 9e18::BIGINT) AS b FROM ordered WHERE field_id = 'assignee'
  UNION ALL SELECT issue_id, from_string, 0, since FROM ordered WHERE field_id = 'assignee' AND seq = 1
  UNION ALL SELECT s.id, u.name, 0, 9e18::BIGINT FROM scoped s LEFT JOIN tracker_users u ON u.key = s.assignee_key
  WHERE s.id NOT IN (SELECT issue_id FROM ordered WHERE field_id = 'assignee')
),
both_of AS (
  SELECT s.issue_id, h.holder, greatest(s.a, h.a) AS a, least(s.b, h.b) AS b
  FROM stays s JOIN held h ON h.issue_id = s.issue_id
  WHERE greatest(s.a, h.a) < least(s.b, h.b)
),
pieces AS (
  SELECT issue_id, holder, strftime(m, '%Y-%m') AS month, greatest(a, epoch_us(m)) AS a, least(b, epoch_us(m + INTERVAL 1 MONTH)) AS b
  FROM (SELECT *, unnest(generate_series(date_trunc('month', make_timestamp(a)), make_timestamp(b), INTERVAL 1 MONTH)) AS m FROM both_of)
),
cut AS (SELECT * FROM pieces WHERE b > a),
at_once AS (
  SELECT x.holder, x.month, x.issue_id, x.a, count(DISTINCT y.issue_id) AS n
  FROM cut x JOIN cut y ON x.holder IS NOT DISTINCT FROM y.holder AND x.month = y.month AND y.a <= x.a AND x.a < y.b
  GROUP BY ALL
)
SELECT holder, month, sum(b - a)::DOUBLE / 86400000000.0 AS days, count(DISTINCT issue_id) AS issues,
  (SELECT max(n) FROM at_once o WHERE o.holder IS NOT DISTINCT FROM cut.holder AND o.month = cut.month) AS max_parallel
FROM cut GROUP BY holder, month
