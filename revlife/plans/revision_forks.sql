-- Revisions that two or more distinct later revisions were based on.
WITH nodes AS (
  SELECT DISTINCT page_id, r.id AS revision_id, r.parentid AS parent_id
  FROM (SELECT id AS page_id, unnest(revision) AS r FROM page_history WHERE ns = 0)
  WHERE r.id IS NOT NULL
)
SELECT page_id, parent_id AS revision_id, count(*) AS n_children,
       list_sort(list(revision_id)) AS child_ids
FROM nodes WHERE parent_id IS NOT NULL GROUP BY page_id, parent_id HAVING count(*) >= 2
