SELECT l_orderkey, p_partkey, ps_suppkey, l_quantity IS NULL AS null_quantity, l_discount IS NULL AS null_discount,
       l_extendedprice IS NULL AS null_price, ps_supplycost IS NULL AS null_cost
FROM ({lines}) AS lp
WHERE profit_margin IS NULL
