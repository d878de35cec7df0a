WITH scoped AS (
  SELECT * FROM issues
  WHERE project_key = 'BC'
    AND status IS NOT NULL AND status <> 'Canceled'
    AND issue_type IS NOT NULL AND issue_type NOT IN ('Epic', 'История')
),
c AS (
  SELECT strftime(created AT TIME ZONE 'UTC', '%Y-%m') AS cohort,
    CASE WHEN status = 'Done' AND done IS NOT NULL AND done >= created THEN epoch_us(done) - epoch_us(created) END AS us
  FROM scoped
)
SELECT cohort, count(*) AS issues,
  count(*) FILTER (WHERE us <= 7 * 86400000000) AS done_7d,
  count(*) FILTER (WHERE us <= 30 * 86400000000) AS done_30d,
  count(*) FILTER (WHERE us <= 90 * 86400000000) AS done_90d,
  round_even(count(*) FILTER (WHERE us <= 30 * 86400000000) / count(*), 4) AS share_30d
FROM c GROUP BY cohort
