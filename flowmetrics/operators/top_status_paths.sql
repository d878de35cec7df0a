WITH scoped AS (
  SELECT * FROM issues
  WHERE project_key = 'BC'
    AND status IS NOT NULL AND status <> 'Canceled'
    AND issue_type IS NOT NULL AND issue_type NOT IN ('Epic', 'История')
),
items AS (
  SELECT unnest(arg_min(c, c.loaded_at)) FROM changelog c GROUP BY c.change_id, c.field_id
),
fin AS (SELECT * FROM scoped WHERE status = 'Done' AND done IS NOT NULL),
visits AS (
  SELECT s.key, i.issue_id, i.change_id, i.from_string, i.to_string AS status, i.created AS entered_at,
    row_number() OVER (PARTITION BY i.issue_id ORDER BY i.created, i.change_id) AS seq,
    lead(i.created) OVER (PARTITION BY i.issue_id ORDER BY i.created, i.change_id) AS left_at,
    lag(i.created) OVER (PARTITION BY i.issue_id ORDER BY i.created, i.change_id) AS prev_at
  FROM items i JOIN scoped s ON s.id = i.issue_id WHERE i.field_id = 'status'
),
paths AS (
  SELECT issue_id,
    arg_min_null(coalesce(from_string, 'NULL'), seq) || ' > ' || string_agg(coalesce(status, 'NULL'), ' > ' ORDER BY seq) AS path
  FROM visits WHERE issue_id IN (SELECT id FROM fin) GROUP BY issue_id
),
counted AS (SELECT path, count(*) AS issues FROM paths GROUP BY path)
SELECT (row_number() OVER (ORDER BY issues DESC, path))::INTEGER AS rank, path, issues,
  round_even(issues / (SELECT count(*) FROM paths), 6) AS share
FROM counted ORDER BY issues DESC, path LIMIT 20
