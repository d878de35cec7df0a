WITH sizes(label, pts) AS (VALUES ('XS', 1), ('xs', 1), ('S', 2), ('s', 2), ('M', 3), ('m', 3), ('L', 5), ('l', 5), ('XL', 8), ('xl', 8)),
problems AS (
  SELECT id, key, 'null_status' AS rule FROM issues WHERE status IS NULL
  UNION ALL SELECT id, key, 'null_type' FROM issues WHERE issue_type IS NULL
  UNION ALL SELECT id, key, 'odd_status' FROM issues
    WHERE status IS NOT NULL AND status NOT IN ('Backlog', 'To Do', 'In Progress', 'In Review', 'Reporter Review', 'Blocked', 'Done', 'Canceled')
  UNION ALL SELECT id, key, 'done_before_created' FROM issues WHERE done < created
  UNION ALL SELECT DISTINCT i.id, i.key, 'unknown_component' FROM issues i, unnest(i.components) AS u(cid)
    WHERE u.cid IS NULL OR u.cid NOT IN (SELECT id FROM components)
  UNION ALL SELECT id, key, 'unknown_epic' FROM issues WHERE epic IS NOT NULL AND epic NOT IN (SELECT key FROM issues)
  UNION ALL SELECT id, key, 'unknown_assignee' FROM issues
    WHERE assignee_key IS NOT NULL AND assignee_key NOT IN (SELECT key FROM tracker_users)
  UNION ALL SELECT i.id, i.key, 'size_conflict' FROM issues i, unnest(i.labels) AS u(label)
    JOIN sizes z ON z.label = u.label GROUP BY i.id, i.key HAVING count(DISTINCT z.pts) > 1
)
SELECT id, key, rule FROM problems
