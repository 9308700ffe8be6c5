SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, l_ingested_at, count(*) AS copies
FROM order_lines
GROUP BY l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax,
         l_returnflag, l_linestatus, l_shipdate, l_commitdate, l_receiptdate, l_shipinstruct, l_shipmode,
         l_comment, l_ingested_at
HAVING count(*) > 1
