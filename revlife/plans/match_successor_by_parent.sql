-- Article revision pairs linked by parent id within a page.
WITH revs AS (
  SELECT page_id, r.id AS revision_id, r.parentid AS parent_id,
         CAST(floor(epoch(r."timestamp")) AS BIGINT) AS start_s
  FROM (SELECT id AS page_id, unnest(revision) AS r FROM page_history WHERE ns = 0)
)
SELECT a.page_id, a.revision_id, b.revision_id AS child_id, a.start_s, b.start_s AS end_s
FROM revs a JOIN revs b ON a.page_id = b.page_id AND b.parent_id = a.revision_id
