SELECT p.p_partkey, p.p_name, ps.ps_partkey, ps.ps_suppkey, ps.ps_supplycost, s.s_suppkey, s.s_nationkey
FROM part_catalog p
JOIN part_offers ps ON ps.ps_partkey = p.p_partkey
JOIN suppliers s ON s.s_suppkey = ps.ps_suppkey
WHERE contains(p.p_name, 'green')
