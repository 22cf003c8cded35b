-- Feed rows set aside: every delivery but the earliest of a revision, rows without a time or contributor.
SELECT revision_id, arrived_at, 'redelivered' AS reason
FROM (SELECT revision_id, arrived_at,
             row_number() OVER (PARTITION BY revision_id ORDER BY arrived_at) AS copy
      FROM revision_feed)
WHERE copy > 1
UNION ALL
SELECT revision_id, arrived_at, 'no_timestamp' FROM revision_feed WHERE ts IS NULL
UNION ALL
SELECT revision_id, arrived_at, 'no_contributor' FROM revision_feed
WHERE (username IS NULL OR length(username) = 0) AND ip IS NULL
