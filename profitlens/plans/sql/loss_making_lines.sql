SELECT l_orderkey, p_partkey, ps_suppkey, s_nationkey, o_orderdate, profit_margin
FROM ({lines}) AS lp
WHERE profit_margin < 0
