SELECT id, key,
  strftime(created AT TIME ZONE 'UTC', '%U') AS week_created,
  strftime(created AT TIME ZONE 'UTC', '%m') AS month_created,
  strftime(created AT TIME ZONE 'UTC', '%Y') AS year_created,
  strftime(created AT TIME ZONE 'UTC', '%Y-%U') AS year_week_created
FROM issues
