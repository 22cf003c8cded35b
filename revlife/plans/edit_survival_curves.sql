WITH exploded AS (SELECT id AS page_id, unnest(revision) AS r FROM page_history WHERE ns = 0),
revisions AS (
  SELECT DISTINCT page_id, r.id AS revision_id, r.timestamp AS ts, r.contributor.username AS username, r.contributor.ip AS ip
  FROM exploded
  WHERE epoch(r.timestamp) <= 1602528423
),
ordered AS (
  SELECT coalesce(username, '') <> '' AS is_registered, epoch(ts) AS start_s,
    epoch(lead(ts) OVER (PARTITION BY page_id ORDER BY ts, revision_id NULLS FIRST, username NULLS FIRST, ip NULLS FIRST)) AS end_s
  FROM revisions
),
ages AS (
  SELECT is_registered, CAST(floor((coalesce(end_s, 1602528423) - start_s) / 86400) AS BIGINT) AS days, count(*) AS n, count(end_s) AS n_ended
  FROM ordered GROUP BY ALL
),
at_risk AS (
  SELECT is_registered, days, CAST(sum(n) OVER (PARTITION BY is_registered ORDER BY days DESC) AS BIGINT) AS n_at_risk, n_ended
  FROM ages
)
SELECT is_registered, days, n_at_risk, n_ended,
  product(1 - n_ended / n_at_risk) OVER (PARTITION BY is_registered ORDER BY days) AS survival
FROM at_risk WHERE n_ended > 0
