-- Histogram of single article revision lifetimes, 20 shared bins.
WITH lifetimes AS (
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
)
SELECT bin, mn + bin * (mx - mn) / 20 AS lo, mn + bin * (mx - mn) / 20 + (mx - mn) / 20 AS hi, is_registered, count(*) AS n
FROM (
  SELECT CASE WHEN mx = mn THEN 0 ELSE CAST(least(19, floor((x - mn) * 20 / (mx - mn))) AS INTEGER) END AS bin,
         is_registered, mn, mx
  FROM (SELECT CAST(live_seconds AS DOUBLE) AS x, is_registered FROM lifetimes WHERE live_seconds IS NOT NULL) v,
       (SELECT min(CAST(live_seconds AS DOUBLE)) AS mn, max(CAST(live_seconds AS DOUBLE)) AS mx FROM lifetimes WHERE live_seconds IS NOT NULL) m
) b
GROUP BY bin, is_registered, mn, mx
