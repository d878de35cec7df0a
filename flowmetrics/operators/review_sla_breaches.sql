WITH scoped AS (
  SELECT * FROM issues
  WHERE project_key = 'BC'
    AND status IS NOT NULL AND status <> 'Canceled'
    AND issue_type IS NOT NULL AND issue_type NOT IN ('Epic', 'История')
),
items AS (
  SELECT unnest(arg_min(c, c.loaded_at)) FROM changelog c GROUP BY c.change_id, c.field_id
),
visits AS (
  SELECT s.key, i.issue_id, i.change_id, i.from_string, i.to_string AS status, i.created AS entered_at,
    row_number() OVER (PARTITION BY i.issue_id ORDER BY i.created, i.change_id) AS seq,
    lead(i.created) OVER (PARTITION BY i.issue_id ORDER BY i.created, i.change_id) AS left_at,
    lag(i.created) OVER (PARTITION BY i.issue_id ORDER BY i.created, i.change_id) AS prev_at
  FROM items i JOIN scoped s ON s.id = i.issue_id WHERE i.field_id = 'status'
),
r AS (
  SELECT *, epoch_us(coalesce(left_at, TIMESTAMPTZ '2026-01-05 06:00:00+00')) - epoch_us(entered_at) AS us
  FROM visits WHERE status IN ('In Review', 'Reporter Review')
)
SELECT key, seq::INTEGER AS seq, status, entered_at, left_at, round_even(us / 8640000.0, 0) / 10000.0 AS days, left_at IS NULL AS open
FROM r WHERE us > 5 * 86400000000
