-- Lifetime of every article revision of page_history, snapshot 1602528423.
WITH revs AS (
  SELECT page_id, title, r.id AS revision_id, r.parentid AS parent_id,
         CAST(floor(epoch(r."timestamp")) AS BIGINT) AS start_s,
         r.contributor.username AS username, r.contributor.ip AS ip
  FROM (SELECT id AS page_id, title, unnest(revision) AS r FROM page_history WHERE ns = 0)
), timed AS (
  SELECT *, lead(start_s) OVER (PARTITION BY page_id
                                ORDER BY start_s NULLS FIRST, revision_id NULLS FIRST) AS end_s
  FROM revs
)
SELECT page_id, title, revision_id, parent_id,
       CASE WHEN length(username) > 0 THEN username ELSE ip END AS contributor,
       coalesce(length(username) > 0, false) AS is_registered,
       start_s, end_s, coalesce(end_s, 1602528423) - start_s AS live_seconds
FROM timed
