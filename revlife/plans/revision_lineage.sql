-- Root revision and depth of each article revision, following parent links.
WITH RECURSIVE nodes AS (
  SELECT page_id, revision_id, min(parent_id) AS parent_id
  FROM (SELECT DISTINCT id AS page_id, r.id AS revision_id, r.parentid AS parent_id
        FROM (SELECT id, unnest(revision) AS r FROM page_history WHERE ns = 0)
        WHERE r.id IS NOT NULL)
  GROUP BY page_id, revision_id
), sizes AS (
  SELECT page_id, count(*) AS n FROM nodes GROUP BY page_id
), links AS (
  SELECT n.page_id, n.revision_id, p.revision_id AS parent, s.n
  FROM nodes n
  JOIN sizes s ON s.page_id = n.page_id
  LEFT JOIN nodes p ON p.page_id = n.page_id AND p.revision_id = n.parent_id
), walk(page_id, start_id, cur, parent, depth, n) AS (
  SELECT page_id, revision_id, revision_id, parent, 0, n FROM links
  UNION ALL
  SELECT w.page_id, w.start_id, l.revision_id, l.parent, w.depth + 1, w.n
  FROM walk w JOIN links l ON l.page_id = w.page_id AND l.revision_id = w.parent
  WHERE w.depth <= w.n
)
SELECT page_id, start_id AS revision_id,
       CASE WHEN max(depth) > max(n) THEN NULL ELSE arg_max(cur, depth) END AS root_id,
       CASE WHEN max(depth) > max(n) THEN NULL ELSE CAST(max(depth) AS BIGINT) END AS depth
FROM walk GROUP BY page_id, start_id
