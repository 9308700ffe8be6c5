SELECT p.p_partkey, p.p_name, ps.ps_suppkey, ps.ps_supplycost, s.s_nationkey, n.n_name
FROM part_catalog p
JOIN part_offers ps ON ps.ps_partkey = p.p_partkey
JOIN suppliers s ON s.s_suppkey = ps.ps_suppkey
JOIN nation_codes n ON n.n_nationkey = s.s_nationkey
WHERE contains(p.p_name, 'green')
