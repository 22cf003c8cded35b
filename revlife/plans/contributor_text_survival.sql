-- Share of the words each contributor brought into articles that the latest text holds.
WITH edits AS (
  SELECT page_id, r.id AS revision_id, r."timestamp" AS ts, r.text AS text,
         CASE WHEN length(r.contributor.username) > 0 THEN r.contributor.username ELSE r.contributor.ip END AS contributor
  FROM (SELECT id AS page_id, unnest(revision) AS r FROM page_history WHERE ns = 0)
  WHERE r.id IS NOT NULL AND r."timestamp" IS NOT NULL AND r.text IS NOT NULL
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY page_id ORDER BY ts DESC, revision_id DESC) = 1 AS latest FROM edits
), words AS (
  SELECT page_id, ts, revision_id, contributor, latest, unnest(string_split_regex(text, '[ \t\n\r]+')) AS word FROM ranked
), credited AS (
  SELECT contributor, bool_or(latest) OVER (PARTITION BY page_id, word) AS survives,
         row_number() OVER (PARTITION BY page_id, word ORDER BY ts, revision_id, contributor NULLS FIRST) AS nth
  FROM words WHERE word <> ''
)
SELECT contributor, count(*) AS n_words, count(*) FILTER (survives) AS n_surviving,
       count(*) FILTER (survives) / count(*) AS survival_rate
FROM credited WHERE nth = 1 GROUP BY contributor
