-- Pooled contributor scores over lifetimes measured through parent links.
WITH revs AS (
  SELECT page_id, r.id AS revision_id, r.parentid AS parent_id,
         CAST(floor(epoch(r."timestamp")) AS BIGINT) AS start_s,
         r.contributor.username AS username, r.contributor.ip AS ip
  FROM (SELECT id AS page_id, unnest(revision) AS r FROM page_history WHERE ns = 0)
), life AS (
  SELECT CASE WHEN length(a.username) > 0 THEN a.username ELSE a.ip END AS contributor,
         coalesce(length(a.username) > 0, false) AS is_registered,
         coalesce(b.start_s, 1602528423) - a.start_s AS live_seconds
  FROM revs a LEFT JOIN revs b ON a.page_id = b.page_id AND b.parent_id = a.revision_id
), pooled AS (
  SELECT contributor, CAST(sum(live_seconds) AS BIGINT) AS score_sum,
         CAST(sum(live_seconds) AS DOUBLE) / nullif(count(live_seconds), 0) AS score_avg,
         count(live_seconds) AS score_count
  FROM life GROUP BY contributor
), flags AS (SELECT DISTINCT contributor, is_registered FROM life)
SELECT f.contributor, p.score_sum, p.score_avg, p.score_count, f.is_registered
FROM flags f JOIN pooled p ON f.contributor IS NOT DISTINCT FROM p.contributor
