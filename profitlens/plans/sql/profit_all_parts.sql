SELECT s.s_nationkey, n.n_name, CAST(year(o.o_orderdate) AS INTEGER) AS order_year,
       CAST(sum(l.l_extendedprice * (1 - l.l_discount) - ps.ps_supplycost * l.l_quantity) AS DECIMAL(38,4))
         AS total_profit
FROM part_catalog p
JOIN part_offers ps ON ps.ps_partkey = p.p_partkey
JOIN suppliers s ON s.s_suppkey = ps.ps_suppkey
JOIN nation_codes n ON n.n_nationkey = s.s_nationkey
JOIN order_lines l ON l.l_partkey = p.p_partkey AND l.l_suppkey = ps.ps_suppkey
JOIN order_headers o ON o.o_orderkey = l.l_orderkey
GROUP BY 1, 2, 3
