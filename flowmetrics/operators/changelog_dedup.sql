WITH items AS (
  SELECT unnest(arg_min(c, c.loaded_at)) FROM changelog c GROUP BY c.change_id, c.field_id
)
SELECT issue_id, change_id, author_key, field_id, from_string, to_string, created, loaded_at FROM items
