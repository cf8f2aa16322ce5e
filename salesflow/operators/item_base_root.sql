-- Each product's root base product, following base links until none, a missing
-- product, a self link or a product already visited on the walk.
WITH RECURSIVE walk AS (
  SELECT item_code AS start_code, item_code AS cur, base_item_code AS base, 0 AS depth,
         [item_code] AS visited, CAST(NULL AS VARCHAR) AS status
  FROM item
  UNION ALL
  SELECT w.start_code,
         CASE WHEN s.status IS NULL THEN w.base ELSE w.cur END,
         CASE WHEN s.status IS NULL THEN s.next_base ELSE w.base END,
         CASE WHEN s.status IS NULL THEN w.depth + 1 ELSE w.depth END,
         CASE WHEN s.status IS NULL THEN list_append(w.visited, w.base) ELSE w.visited END,
         s.status
  FROM walk w
  JOIN LATERAL (
    SELECT n.base_item_code AS next_base,
           CASE WHEN w.base IS NULL THEN 'root'
                WHEN n.item_code IS NULL THEN 'missing'
                WHEN w.base = w.cur THEN 'self'
                WHEN list_contains(w.visited, w.base) THEN 'cycle' END AS status
    FROM (SELECT 1) one LEFT JOIN item n ON n.item_code = w.base
  ) s ON TRUE
  WHERE w.status IS NULL
)
SELECT start_code AS item_code, cur AS root_code, CAST(depth AS INTEGER) AS depth, status
FROM walk WHERE status IS NOT NULL
