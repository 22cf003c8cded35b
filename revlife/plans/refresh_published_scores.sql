WITH exploded AS (SELECT id AS page_id, unnest(revision) AS r FROM page_history WHERE ns = 0),
stored AS (
  SELECT page_id, r.id AS revision_id, epoch(r.timestamp) AS start_s, r.contributor.username AS username, r.contributor.ip AS ip
  FROM exploded
),
fed AS (
  SELECT page_id, revision_id, epoch(ts) AS start_s, username, ip
  FROM (
    SELECT *, row_number() OVER (PARTITION BY revision_id ORDER BY arrived_at, page_id, ns NULLS FIRST, title NULLS FIRST,
      parent_id NULLS FIRST, ts NULLS FIRST, username NULLS FIRST, ip NULLS FIRST) AS copy
    FROM revision_feed
  ) f
  WHERE copy = 1 AND ns = 0
    AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.page_id = f.page_id AND s.revision_id = f.revision_id)
),
told AS (
  SELECT 'published' AS state, 1602528423 AS end_s, * FROM stored
  UNION ALL SELECT 'current', 1606780800, * FROM stored
  UNION ALL SELECT 'current', 1606780800, * FROM fed
),
named AS (
  SELECT *, CASE WHEN username <> '' THEN username ELSE ip END AS contributor, coalesce(username, '') <> '' AS is_registered
  FROM told
),
lived AS (
  SELECT state, contributor, is_registered, coalesce(lead(start_s) OVER (PARTITION BY state, page_id
    ORDER BY start_s NULLS FIRST, revision_id NULLS FIRST, contributor NULLS FIRST), end_s) - start_s AS live_seconds
  FROM named
),
scores AS (
  SELECT state, contributor, CAST(sum(live_seconds) AS BIGINT) AS score_sum, avg(live_seconds) AS score_avg,
    count(live_seconds) AS score_count, unnest(list(DISTINCT is_registered)) AS is_registered
  FROM lived GROUP BY state, contributor
)
SELECT c.contributor, c.score_sum, c.score_avg, c.score_count, c.is_registered
FROM (SELECT * FROM scores WHERE state = 'current') c
WHERE NOT EXISTS (
  SELECT 1 FROM scores p
  WHERE p.state = 'published' AND p.contributor IS NOT DISTINCT FROM c.contributor AND p.is_registered = c.is_registered
    AND p.score_sum IS NOT DISTINCT FROM c.score_sum AND p.score_count = c.score_count
)
