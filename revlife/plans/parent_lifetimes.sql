-- Lifetimes through parent links: until each child, else until the snapshot.
WITH revs AS (
  SELECT page_id, r.id AS revision_id, r.parentid AS parent_id,
         CAST(floor(epoch(r."timestamp")) AS BIGINT) AS start_s,
         r.contributor.username AS username, r.contributor.ip AS ip
  FROM (SELECT id AS page_id, unnest(revision) AS r FROM page_history WHERE ns = 0)
)
SELECT a.page_id, a.revision_id, b.revision_id AS child_id,
       CASE WHEN length(a.username) > 0 THEN a.username ELSE a.ip END AS contributor,
       coalesce(length(a.username) > 0, false) AS is_registered,
       a.start_s, b.start_s AS end_s, coalesce(b.start_s, 1602528423) - a.start_s AS live_seconds
FROM revs a LEFT JOIN revs b ON a.page_id = b.page_id AND b.parent_id = a.revision_id
