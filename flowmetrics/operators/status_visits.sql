WITH scoped AS (
  SELECT id, key FROM issues
  WHERE project_key = 'BC'
    AND status IS NOT NULL AND status <> 'Canceled'
    AND issue_type IS NOT NULL AND issue_type NOT IN ('Epic', 'История')
),
firsts AS (
  SELECT arg_min(c, c.loaded_at) AS item FROM changelog c
  WHERE c.field_id = 'status' GROUP BY c.change_id, c.field_id
),
items AS (
  SELECT s.key, f.item.issue_id, f.item.change_id, f.item.to_string, f.item.created
  FROM firsts f JOIN scoped s ON s.id = f.item.issue_id
),
ordered AS (
  SELECT key, issue_id, to_string, created,
    row_number() OVER (PARTITION BY issue_id ORDER BY created, change_id) AS seq,
    lead(created) OVER (PARTITION BY issue_id ORDER BY created, change_id) AS left_at
  FROM items
)
SELECT key, seq::INTEGER AS seq, to_string AS status, created AS entered_at, left_at,
  round_even((epoch_us(left_at) - epoch_us(created)) / 8640000.0, 0) / 10000.0 AS days
FROM ordered
