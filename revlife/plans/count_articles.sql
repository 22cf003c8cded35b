-- Number of page rows in namespace 0.
SELECT count(*) AS n FROM page_history WHERE ns = 0
