-- Each article revision with its contributor's pooled lifetime scores.
WITH revs AS (
  SELECT page_id, r.id AS revision_id,
         CAST(floor(epoch(r."timestamp")) AS BIGINT) AS start_s,
         r.contributor.username AS username, r.contributor.ip AS ip
  FROM (SELECT id AS page_id, unnest(revision) AS r FROM page_history WHERE ns = 0)
), life AS (
  SELECT page_id, revision_id,
         CASE WHEN length(username) > 0 THEN username ELSE ip END AS contributor,
         coalesce(length(username) > 0, false) AS is_registered,
         coalesce(lead(start_s) OVER (PARTITION BY page_id
                                      ORDER BY start_s NULLS FIRST, revision_id NULLS FIRST),
                  1602528423) - start_s AS live_seconds
  FROM revs
), pooled AS (
  SELECT contributor, CAST(sum(live_seconds) AS BIGINT) AS score_sum,
         CAST(sum(live_seconds) AS DOUBLE) / nullif(count(live_seconds), 0) AS score_avg,
         count(live_seconds) AS score_count
  FROM life GROUP BY contributor
)
SELECT l.page_id, l.revision_id, l.contributor, l.is_registered, l.live_seconds,
       p.score_sum, p.score_avg, p.score_count
FROM life l JOIN pooled p ON l.contributor IS NOT DISTINCT FROM p.contributor
