-- Pooled contributor scores computed separately within each dataset root.
WITH revs AS (
  SELECT root, page_id, r.id AS revision_id,
         CAST(floor(epoch(r."timestamp")) AS BIGINT) AS start_s,
         r.contributor.username AS username, r.contributor.ip AS ip
  FROM (SELECT root, id AS page_id, unnest(revision) AS r FROM page_history WHERE ns = 0)
), life AS (
  SELECT root, CASE WHEN length(username) > 0 THEN username ELSE ip END AS contributor,
         coalesce(length(username) > 0, false) AS is_registered,
         coalesce(lead(start_s) OVER (PARTITION BY root, page_id
                                      ORDER BY start_s NULLS FIRST, revision_id NULLS FIRST),
                  1602528423) - start_s AS live_seconds
  FROM revs
), pooled AS (
  SELECT root, contributor, CAST(sum(live_seconds) AS BIGINT) AS score_sum,
         CAST(sum(live_seconds) AS DOUBLE) / nullif(count(live_seconds), 0) AS score_avg,
         count(live_seconds) AS score_count
  FROM life GROUP BY root, contributor
), flags AS (SELECT DISTINCT root, contributor, is_registered FROM life)
SELECT f.root, f.contributor, p.score_sum, p.score_avg, p.score_count, f.is_registered
FROM flags f JOIN pooled p ON f.root = p.root AND f.contributor IS NOT DISTINCT FROM p.contributor
