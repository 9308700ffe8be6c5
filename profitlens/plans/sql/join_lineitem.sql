SELECT p.p_partkey, p.p_name, ps.ps_suppkey, ps.ps_supplycost, s.s_nationkey, n.n_name,
       l.l_orderkey, l.l_partkey, l.l_extendedprice, l.l_discount, l.l_quantity
FROM part_catalog p
JOIN part_offers ps ON ps.ps_partkey = p.p_partkey
JOIN suppliers s ON s.s_suppkey = ps.ps_suppkey
JOIN nation_codes n ON n.n_nationkey = s.s_nationkey
JOIN order_lines l ON l.l_partkey = p.p_partkey AND l.l_suppkey = ps.ps_suppkey
WHERE contains(p.p_name, 'green')
