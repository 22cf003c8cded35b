-- Quarantine rows: one per article revision and defect.
WITH arts AS (
  SELECT page_id, r.id AS revision_id, r.parentid AS parent_id, r."timestamp" AS ts,
         r.contributor.username AS username, r.contributor.ip AS ip
  FROM (SELECT id AS page_id, unnest(revision) AS r FROM page_history WHERE ns = 0)
), known AS (
  SELECT DISTINCT id AS page_id, r.id AS revision_id
  FROM (SELECT id, unnest(revision) AS r FROM page_history) WHERE r.id IS NOT NULL
)
SELECT page_id, revision_id, 'no_id' AS reason FROM arts WHERE revision_id IS NULL
UNION ALL
SELECT page_id, revision_id, 'no_timestamp' FROM arts WHERE ts IS NULL
UNION ALL
SELECT page_id, revision_id, 'no_contributor' FROM arts
WHERE (username IS NULL OR length(username) = 0) AND ip IS NULL
UNION ALL
SELECT a.page_id, a.revision_id, 'missing_parent' FROM arts a
WHERE a.parent_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM known k WHERE k.page_id = a.page_id AND k.revision_id = a.parent_id)
