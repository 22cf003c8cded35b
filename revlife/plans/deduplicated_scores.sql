-- Pooled contributor scores after dropping repeated copies of revisions.
WITH revs AS (
  SELECT DISTINCT page_id, r.id AS revision_id, r.parentid AS parent_id, r."timestamp" AS ts,
         r.contributor.username AS username, r.contributor.ip AS ip
  FROM (SELECT id AS page_id, unnest(revision) AS r FROM page_history WHERE ns = 0)
), life AS (
  SELECT CASE WHEN length(username) > 0 THEN username ELSE ip END AS contributor,
         coalesce(length(username) > 0, false) AS is_registered,
         coalesce(lead(CAST(floor(epoch(ts)) AS BIGINT)) OVER (PARTITION BY page_id
                      ORDER BY CAST(floor(epoch(ts)) AS BIGINT) NULLS FIRST, revision_id NULLS FIRST),
                  1602528423) - CAST(floor(epoch(ts)) AS BIGINT) AS live_seconds
  FROM revs
), pooled AS (
  SELECT contributor, CAST(sum(live_seconds) AS BIGINT) AS score_sum,
         CAST(sum(live_seconds) AS DOUBLE) / nullif(count(live_seconds), 0) AS score_avg,
         count(live_seconds) AS score_count
  FROM life GROUP BY contributor
), flags AS (SELECT DISTINCT contributor, is_registered FROM life)
SELECT f.contributor, p.score_sum, p.score_avg, p.score_count, f.is_registered
FROM flags f JOIN pooled p ON f.contributor IS NOT DISTINCT FROM p.contributor
