-- Mean quantity per return flag and line status.
SELECT l_returnflag, l_linestatus, avg(l_quantity) AS avg_quantity
FROM lineitem WHERE l_returnflag IS NOT NULL AND l_linestatus IS NOT NULL
GROUP BY l_returnflag, l_linestatus
