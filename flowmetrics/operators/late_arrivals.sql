WITH items AS (
  SELECT unnest(arg_min(c, c.loaded_at)) FROM changelog c GROUP BY c.change_id, c.field_id
)
SELECT strftime(created AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS items,
  count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(created) > 3600000000) AS late_1h,
  count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(created) > 86400000000) AS late_1d,
  count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(created) > 7 * 86400000000) AS late_7d,
  max(epoch_us(loaded_at) - epoch_us(created)) / 3600000000.0 AS max_lateness_hours
FROM items GROUP BY 1
