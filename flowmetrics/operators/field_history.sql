WITH items AS (
  SELECT unnest(arg_min(c, c.loaded_at)) FROM changelog c GROUP BY c.change_id, c.field_id
)
SELECT issue_id, field_id,
  (row_number() OVER (PARTITION BY issue_id, field_id ORDER BY created, change_id))::INTEGER AS seq,
  change_id, to_string AS value, from_string AS previous, created AS valid_from,
  lead(created) OVER (PARTITION BY issue_id, field_id ORDER BY created, change_id) AS valid_to,
  (lead(created) OVER (PARTITION BY issue_id, field_id ORDER BY created, change_id)) IS NULL AS is_current
FROM items
