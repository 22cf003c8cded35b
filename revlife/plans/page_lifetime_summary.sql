-- Per article page: revisions, timed revisions, first start and summed lifetimes.
WITH revs AS (
  SELECT page_id, r.id AS revision_id, CAST(floor(epoch(r."timestamp")) AS BIGINT) AS start_s
  FROM (SELECT id AS page_id, unnest(revision) AS r FROM page_history WHERE ns = 0)
), life AS (
  SELECT page_id, start_s,
         coalesce(lead(start_s) OVER (PARTITION BY page_id
                                      ORDER BY start_s NULLS FIRST, revision_id NULLS FIRST),
                  1602528423) - start_s AS live_seconds
  FROM revs
)
SELECT page_id, count(*) AS n_revisions, count(start_s) AS n_timed, min(start_s) AS first_start_s,
       CAST(sum(live_seconds) AS BIGINT) AS sum_live_seconds
FROM life GROUP BY page_id
