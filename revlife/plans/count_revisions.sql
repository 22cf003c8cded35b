-- Number of revisions of namespace-0 page rows.
SELECT count(*) AS n FROM (SELECT unnest(revision) AS r FROM page_history WHERE ns = 0)
