SELECT l_orderkey, p_partkey, ps_suppkey,
       l_extendedprice * (1 - l_discount) AS revenue,
       ps_supplycost * l_quantity AS supply_cost
FROM ({lines}) AS lp
