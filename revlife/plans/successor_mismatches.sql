-- Article revisions whose next revision in time is not one of their children.
WITH d AS (
  SELECT DISTINCT page_id, r.id AS revision_id, r.parentid AS parent_id,
         CAST(floor(epoch(r."timestamp")) AS BIGINT) AS start_s
  FROM (SELECT id AS page_id, unnest(revision) AS r FROM page_history WHERE ns = 0)
  WHERE r.id IS NOT NULL
), t AS (
  SELECT *, lead(revision_id) OVER (PARTITION BY page_id ORDER BY start_s NULLS FIRST, revision_id) AS next_id
  FROM d
), c AS (
  SELECT page_id, parent_id, list_sort(list(DISTINCT revision_id)) AS child_ids
  FROM d WHERE parent_id IS NOT NULL GROUP BY page_id, parent_id
)
SELECT t.page_id, t.revision_id, t.next_id, coalesce(c.child_ids, CAST([] AS BIGINT[])) AS child_ids
FROM t LEFT JOIN c ON c.page_id = t.page_id AND c.parent_id = t.revision_id
WHERE (t.next_id IS NULL AND len(coalesce(c.child_ids, CAST([] AS BIGINT[]))) > 0)
   OR (t.next_id IS NOT NULL AND NOT list_contains(coalesce(c.child_ids, CAST([] AS BIGINT[])), t.next_id))
