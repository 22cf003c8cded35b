-- Lifetime scores per contributor and UTC month of the article revision, snapshot 1602528423.
WITH revs AS (
  SELECT page_id, r.id AS revision_id,
         CAST(floor(epoch(r."timestamp")) AS BIGINT) AS start_s,
         r.contributor.username AS username, r.contributor.ip AS ip
  FROM (SELECT id AS page_id, unnest(revision) AS r FROM page_history WHERE ns = 0)
), life AS (
  SELECT CASE WHEN length(username) > 0 THEN username ELSE ip END AS contributor,
         start_s,
         coalesce(lead(start_s) OVER (PARTITION BY page_id
                                      ORDER BY start_s NULLS FIRST, revision_id NULLS FIRST),
                  1602528423) - start_s AS live_seconds
  FROM revs
)
SELECT contributor,
       make_timestamp(year(to_timestamp(start_s) AT TIME ZONE 'UTC'), month(to_timestamp(start_s) AT TIME ZONE 'UTC'), 1, 0, 0, 0) AS month,
       CAST(sum(live_seconds) AS BIGINT) AS score_sum,
       CAST(sum(live_seconds) AS DOUBLE) / nullif(count(live_seconds), 0) AS score_avg,
       count(live_seconds) AS score_count
FROM life WHERE start_s IS NOT NULL
GROUP BY 1, 2
