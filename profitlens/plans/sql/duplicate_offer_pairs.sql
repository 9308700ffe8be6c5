SELECT ps_partkey, ps_suppkey, count(*) AS offer_rows, count(DISTINCT ps_supplycost) AS distinct_costs
FROM part_offers GROUP BY 1, 2 HAVING count(*) >= 2
