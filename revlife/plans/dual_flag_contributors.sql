-- Names used both as a registered username and as an anonymous address.
WITH revs AS (
  SELECT CASE WHEN length(r.contributor.username) > 0 THEN r.contributor.username
              ELSE r.contributor.ip END AS contributor,
         coalesce(length(r.contributor.username) > 0, false) AS is_registered
  FROM (SELECT unnest(revision) AS r FROM page_history WHERE ns = 0)
)
SELECT contributor, count(*) FILTER (WHERE is_registered) AS n_registered,
       count(*) FILTER (WHERE NOT is_registered) AS n_anonymous
FROM revs WHERE contributor IS NOT NULL GROUP BY contributor
HAVING count(*) FILTER (WHERE is_registered) > 0 AND count(*) FILTER (WHERE NOT is_registered) > 0
