WITH lowest AS (SELECT ps_partkey AS part, min(ps_supplycost) AS cost FROM part_offers GROUP BY ps_partkey)
SELECT s_nationkey, n_name, CAST(year(o_orderdate) AS INTEGER) AS order_year,
       CAST(sum(profit_margin) AS DECIMAL(38,4)) AS total_profit,
       CAST(sum(l_extendedprice * (1 - l_discount) - cost * l_quantity) AS DECIMAL(38,4)) AS profit_at_lowest_cost,
       CAST(sum((ps_supplycost - cost) * l_quantity) AS DECIMAL(38,4)) AS gain
FROM ({lines}) AS lp JOIN lowest ON part = p_partkey
WHERE profit_margin IS NOT NULL GROUP BY ALL
