WITH items AS (
  SELECT unnest(arg_min(c, c.loaded_at)) FROM changelog c GROUP BY c.change_id, c.field_id
)
SELECT s.project_key, strftime(i.created AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS changes,
  count(*) FILTER (WHERE i.author_key = 'svc-automation') AS automation,
  count(*) FILTER (WHERE i.author_key IS NULL) AS system,
  count(DISTINCT i.author_key) FILTER (WHERE i.author_key <> 'svc-automation') AS authors
FROM items i JOIN issues s ON s.id = i.issue_id
GROUP BY 1, 2
