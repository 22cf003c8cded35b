-- Registered against anonymous article editing.
WITH revs AS (
  SELECT page_id, r.id AS revision_id, CAST(floor(epoch(r."timestamp")) AS BIGINT) AS start_s,
         r.contributor.username AS username, r.contributor.ip AS ip
  FROM (SELECT id AS page_id, unnest(revision) AS r FROM page_history WHERE ns = 0)
), life AS (
  SELECT CASE WHEN length(username) > 0 THEN username ELSE ip END AS contributor,
         coalesce(length(username) > 0, false) AS is_registered,
         coalesce(lead(start_s) OVER (PARTITION BY page_id
                                      ORDER BY start_s NULLS FIRST, revision_id NULLS FIRST),
                  1602528423) - start_s AS live_seconds
  FROM revs
)
SELECT is_registered, count(*) AS n_revisions, count(DISTINCT contributor) AS n_contributors,
       CAST(sum(live_seconds) AS BIGINT) AS sum_live_seconds,
       CAST(sum(live_seconds) AS DOUBLE) / nullif(count(live_seconds), 0) AS avg_live_seconds
FROM life GROUP BY is_registered
