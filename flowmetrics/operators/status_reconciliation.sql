WITH items AS (
  SELECT unnest(arg_min(c, c.loaded_at)) FROM changelog c GROUP BY c.change_id, c.field_id
),
last AS (
  SELECT issue_id, arg_max_null(to_string, (created, change_id)) AS log_status, max(created) AS last_change_at
  FROM items WHERE field_id = 'status' GROUP BY issue_id
)
SELECT i.id, i.key, i.status AS stored_status, l.log_status, l.last_change_at
FROM issues i JOIN last l ON l.issue_id = i.id
WHERE i.status IS DISTINCT FROM l.log_status
