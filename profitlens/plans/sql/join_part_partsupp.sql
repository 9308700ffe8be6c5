SELECT p.p_partkey, p.p_name, ps.ps_partkey, ps.ps_suppkey, ps.ps_supplycost
FROM part_catalog p
JOIN part_offers ps ON ps.ps_partkey = p.p_partkey
WHERE contains(p.p_name, 'green')
