SELECT p_partkey, p_name, ps_suppkey, ps_supplycost, s_nationkey, n_name, l_orderkey, l_partkey,
       l_extendedprice, l_discount, l_quantity, o_orderkey, o_orderdate
FROM ({lines}) AS lp
