SELECT id, key,
  CASE
    WHEN list_contains(labels, 'XL') OR list_contains(labels, 'xl') THEN 8
    WHEN list_contains(labels, 'L') OR list_contains(labels, 'l') THEN 5
    WHEN list_contains(labels, 'M') OR list_contains(labels, 'm') THEN 3
    WHEN list_contains(labels, 'S') OR list_contains(labels, 's') THEN 2
    WHEN list_contains(labels, 'XS') OR list_contains(labels, 'xs') THEN 1
  END::INTEGER AS sp
FROM issues
