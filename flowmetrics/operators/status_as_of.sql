WITH items AS (
  SELECT unnest(arg_min(c, c.loaded_at)) FROM changelog c GROUP BY c.change_id, c.field_id
),
st AS (SELECT * FROM items WHERE field_id = 'status'),
per AS (
  SELECT issue_id,
    arg_max_null(to_string, (created, change_id)) FILTER (WHERE created <= TIMESTAMPTZ '2024-01-01 00:00:00+00') AS last_to,
    count(*) FILTER (WHERE created <= TIMESTAMPTZ '2024-01-01 00:00:00+00') AS n_before,
    arg_min_null(from_string, (created, change_id)) AS first_from
  FROM st GROUP BY issue_id
)
SELECT i.id, i.key,
  CASE WHEN p.n_before > 0 THEN p.last_to WHEN p.issue_id IS NOT NULL THEN p.first_from ELSE i.status END AS status_at
FROM issues i LEFT JOIN per p ON p.issue_id = i.id
WHERE i.created <= TIMESTAMPTZ '2024-01-01 00:00:00+00'
