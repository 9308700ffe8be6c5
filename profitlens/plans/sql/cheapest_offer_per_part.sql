WITH m AS (SELECT ps_partkey, min(ps_supplycost) AS min_cost FROM part_offers GROUP BY 1)
SELECT DISTINCT o.ps_partkey, o.ps_suppkey, m.min_cost
FROM part_offers o JOIN m ON m.ps_partkey = o.ps_partkey AND o.ps_supplycost = m.min_cost
