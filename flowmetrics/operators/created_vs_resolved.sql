WITH scoped AS (
  SELECT * FROM issues
  WHERE project_key = 'BC'
    AND status IS NOT NULL AND status <> 'Canceled'
    AND issue_type IS NOT NULL AND issue_type NOT IN ('Epic', 'История')
),
ev AS (
  SELECT date_trunc('month', created AT TIME ZONE 'UTC') AS m, 1 AS c, 0 AS r FROM scoped
  UNION ALL SELECT date_trunc('month', done AT TIME ZONE 'UTC'), 0, 1 FROM scoped WHERE done IS NOT NULL
),
months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM ev),
per AS (SELECT months.m, coalesce(sum(c), 0) AS created, coalesce(sum(r), 0) AS resolved FROM months LEFT JOIN ev ON ev.m = months.m GROUP BY months.m)
SELECT strftime(m, '%Y-%m') AS month, created::BIGINT AS created, resolved::BIGINT AS resolved, (created - resolved)::BIGINT AS net,
  (sum(created - resolved) OVER (ORDER BY m))::BIGINT AS backlog_end
FROM per
