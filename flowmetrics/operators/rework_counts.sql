WITH scoped AS (
  SELECT * FROM issues
  WHERE project_key = 'BC'
    AND status IS NOT NULL AND status <> 'Canceled'
    AND issue_type IS NOT NULL AND issue_type NOT IN ('Epic', 'История')
),
items AS (
  SELECT unnest(arg_min(c, c.loaded_at)) FROM changelog c GROUP BY c.change_id, c.field_id
),
st AS (SELECT i.*, s.key FROM items i JOIN scoped s ON s.id = i.issue_id WHERE i.field_id = 'status'),
cs AS (
  SELECT issue_id, min(created) FILTER (WHERE from_string = 'Backlog') AS c FROM changelog
  WHERE field_id = 'status' GROUP BY issue_id
)
SELECT st.key,
  count(*) FILTER (WHERE from_string = 'Done' AND to_string <> 'Done')::INTEGER AS reopens,
  count(*) FILTER (WHERE to_string = 'Backlog' AND st.created > cs.c)::INTEGER AS backlog_returns,
  count(*) FILTER (WHERE from_string IN ('In Review', 'Reporter Review') AND to_string IN ('In Progress', 'To Do'))::INTEGER AS review_rejections
FROM st JOIN cs ON cs.issue_id = st.issue_id
GROUP BY st.key
