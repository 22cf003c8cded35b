-- Share of each contributor's distinct article edits that someone else reverted.
WITH edits AS (
  SELECT DISTINCT page_id, r.id AS revision_id, r."timestamp" AS ts,
         r.contributor.username AS username, r.contributor.ip AS ip, r.text AS text
  FROM (SELECT id AS page_id, unnest(revision) AS r FROM page_history WHERE ns = 0)
), placed AS (
  SELECT page_id, text, CASE WHEN length(username) > 0 THEN username ELSE ip END AS contributor,
         row_number() OVER (PARTITION BY page_id ORDER BY ts NULLS FIRST, revision_id NULLS FIRST,
                            text NULLS FIRST, username NULLS FIRST, ip NULLS FIRST) AS pos
  FROM edits
), restoring AS (
  SELECT b.page_id, b.pos, b.contributor, max(a.pos) AS restored
  FROM placed b JOIN placed a ON a.page_id = b.page_id AND a.text = b.text AND a.pos BETWEEN b.pos - 15 AND b.pos - 1
  GROUP BY ALL
), reverted AS (
  SELECT DISTINCT x.page_id, x.pos
  FROM placed x JOIN restoring b ON x.page_id = b.page_id AND x.pos > b.restored AND x.pos < b.pos
   AND x.contributor IS DISTINCT FROM b.contributor
)
SELECT contributor, count(*) AS n_revisions, count(v.pos) AS n_reverted, count(v.pos) / count(*) AS revert_rate
FROM placed p LEFT JOIN reverted v ON p.page_id = v.page_id AND p.pos = v.pos
GROUP BY contributor
