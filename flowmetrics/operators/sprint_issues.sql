WITH pos AS (
  SELECT i.key, i.status, i.done, i.labels, i.sprints, i.components,
    unnest(generate_series(1, greatest(len(coalesce(i.sprints, [])), len(coalesce(i.components, []))))) AS p
  FROM issues i
  WHERE i.project_key = 'BC'
),
pairs AS (
  SELECT key, status, done, labels, sprints[p] AS sprint, components[p] AS component_id FROM pos
)
SELECT p.key, p.status, p.done, p.labels, p.component_id, p.sprint, c.name AS component_name
FROM pairs p LEFT JOIN components c ON c.id = p.component_id
WHERE p.sprint = 'Core.S10'
