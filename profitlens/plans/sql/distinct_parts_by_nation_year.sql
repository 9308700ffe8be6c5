SELECT s_nationkey, n_name, CAST(year(o_orderdate) AS INTEGER) AS order_year,
       count(DISTINCT p_partkey) AS distinct_parts, count(DISTINCT l_orderkey) AS distinct_orders,
       count(*) AS line_count
FROM ({lines}) AS lp
GROUP BY 1, 2, 3
