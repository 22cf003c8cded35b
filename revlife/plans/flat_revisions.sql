-- Every stored revision of every namespace as a flat row.
SELECT page_id, title, ns, r.id AS revision_id, r.parentid AS parent_id, r."timestamp" AS ts,
       r.contributor.username AS username, r.contributor.ip AS ip
FROM (SELECT id AS page_id, title, ns, unnest(revision) AS r FROM page_history)
