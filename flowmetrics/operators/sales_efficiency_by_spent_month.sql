WITH scoped AS (
  SELECT * FROM issues
  WHERE project_key = 'BC'
    AND status IS NOT NULL AND status <> 'Canceled'
    AND issue_type IS NOT NULL AND issue_type NOT IN ('Epic', 'История')
),
sales_components(name) AS (VALUES ('B2B Marketing'), ('Вторичка'), ('SMB'), ('Newbuilding'), ('Продажи'), ('Countryside')),
sales_rows AS (
  SELECT DISTINCT s.id, c.name,
    CASE WHEN s.key IN ('BC-4286', 'BC-4294', 'BC-4278', 'BC-4265', 'BC-4259', 'BC-4251', 'BC-4170',
      'BC-4150', 'BC-4134', 'BC-4035', 'BC-4034', 'BC-4028', 'BC-4026', 'BC-4014', 'BC-4001', 'BC-3994',
      'BC-3988', 'BC-3980', 'BC-3976', 'BC-3951', 'BC-3939', 'BC-3938', 'BC-3937', 'BC-3921', 'BC-3920',
      'BC-3915', 'BC-3907', 'BC-3795') THEN 'Fail' ELSE s.issue_type END AS issue_type
  FROM scoped s, unnest(s.components) AS u(cid) JOIN components c ON c.id = u.cid
  WHERE c.name IN (SELECT name FROM sales_components)
),
tr AS (
  SELECT c.issue_id, c.to_string, c.created AT TIME ZONE 'UTC' AS a,
    lead(c.created) OVER (PARTITION BY c.issue_id ORDER BY c.created, c.change_id, c.loaded_at DESC) AT TIME ZONE 'UTC' AS b
  FROM changelog c JOIN scoped s ON s.id = c.issue_id WHERE c.field_id = 'status'
),
pieces AS (
  SELECT issue_id, m, greatest(a, m) AS ps, least(b, m + INTERVAL 1 MONTH) AS pe
  FROM (SELECT *, unnest(generate_series(date_trunc('month', a), date_trunc('month', b), INTERVAL 1 MONTH)) AS m
        FROM tr WHERE to_string = 'In Progress' AND b IS NOT NULL AND b > a)
),
categories(issue_type, load_type, weight) AS (VALUES
  ('Ad-hoc', 'Ad-hoc и выгрузки', 0.91::DOUBLE), ('Ad-hoc', 'Бизнесовая операционка', 0.09::DOUBLE),
  ('Задача', 'Проекты развития', 1.0::DOUBLE), ('Доработка отчета', 'Проекты развития', 1.0::DOUBLE),
  ('Новый отчет', 'Проекты развития', 1.0::DOUBLE), ('Ошибка', 'Техническая операционка', 1.0::DOUBLE),
  ('Fail', 'Техническая операционка', 1.0::DOUBLE)
),
weighted AS (
  SELECT strftime(p.m, '%Y') AS year_spent, strftime(p.m, '%m') AS month_spent, coalesce(c.load_type, '') AS load_type,
    (epoch_us(p.pe) - epoch_us(p.ps)) / 86400000000.0 * coalesce(c.weight, 1.0) AS d
  FROM pieces p JOIN sales_rows r ON r.id = p.issue_id LEFT JOIN categories c ON c.issue_type = r.issue_type
  WHERE p.pe > p.ps
),
per AS (SELECT year_spent, month_spent, load_type, sum(d) AS in_progress_days FROM weighted GROUP BY ALL)
SELECT year_spent, month_spent, load_type, in_progress_days,
  sum(in_progress_days) OVER (PARTITION BY year_spent, month_spent) AS in_progress_days_month,
  round_even(100.0 * in_progress_days / nullif(sum(in_progress_days) OVER (PARTITION BY year_spent, month_spent), 0), 2) AS percentage
FROM per
