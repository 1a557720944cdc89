SELECT l_returnflag, l_linestatus,
       grouping(l_returnflag) = 1 AS all_flags,
       grouping(l_linestatus) = 1 AS all_statuses,
       count(*) AS n_lines,
       sum(try_cast(l_quantity::VARCHAR AS DECIMAL(15, 2)))::DECIMAL(38, 2) AS total_quantity
FROM lineitem
GROUP BY CUBE (l_returnflag, l_linestatus)
HAVING count(*) > 0
