-- The first 20 score rows in stored order.
WITH scores AS (
  WITH revs AS (
    SELECT page_id,
           r.id AS revision_id,
           CAST(floor(epoch(r."timestamp")) AS BIGINT) AS start_s,
           r.contributor.username AS username,
           r.contributor.ip AS ip
    FROM (SELECT id AS page_id, unnest(revision) AS r FROM page_history WHERE ns = 0)
  ), life AS (
    SELECT CASE WHEN length(username) > 0 THEN username ELSE ip END AS contributor,
           coalesce(length(username) > 0, false) AS is_registered,
           coalesce(lead(start_s) OVER (PARTITION BY page_id
                                        ORDER BY start_s NULLS FIRST, revision_id NULLS FIRST),
                    1602528423) - start_s AS live_seconds
    FROM revs
  ), pooled AS (
    SELECT contributor,
           CAST(sum(live_seconds) AS BIGINT) AS score_sum,
           CAST(sum(live_seconds) AS DOUBLE) / nullif(count(live_seconds), 0) AS score_avg,
           count(live_seconds) AS score_count
    FROM life GROUP BY contributor
  ), flags AS (
    SELECT DISTINCT contributor, is_registered FROM life
  )
  SELECT f.contributor, p.score_sum, p.score_avg, p.score_count, f.is_registered
  FROM flags f JOIN pooled p ON f.contributor IS NOT DISTINCT FROM p.contributor
)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY contributor DESC NULLS LAST, score_sum DESC NULLS LAST,
         score_avg DESC NULLS LAST, score_count DESC NULLS LAST, is_registered DESC NULLS LAST) AS INTEGER) AS pos,
       contributor, score_sum, score_avg, score_count, is_registered FROM scores) WHERE pos <= 20
