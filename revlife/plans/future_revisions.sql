-- Article revisions dated after the snapshot 1602528423.
WITH revs AS (
  SELECT page_id, r.id AS revision_id, CAST(floor(epoch(r."timestamp")) AS BIGINT) AS start_s,
         r.contributor.username AS username, r.contributor.ip AS ip
  FROM (SELECT id AS page_id, unnest(revision) AS r FROM page_history WHERE ns = 0)
), life AS (
  SELECT page_id, revision_id, start_s,
         CASE WHEN length(username) > 0 THEN username ELSE ip END AS contributor,
         coalesce(lead(start_s) OVER (PARTITION BY page_id
                                      ORDER BY start_s NULLS FIRST, revision_id NULLS FIRST),
                  1602528423) - start_s AS live_seconds
  FROM revs
)
SELECT page_id, revision_id, contributor, start_s, live_seconds FROM life WHERE start_s > 1602528423
