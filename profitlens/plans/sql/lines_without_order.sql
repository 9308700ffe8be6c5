SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber,
       CASE WHEN l_orderkey IS NULL THEN 'null_key' ELSE 'unknown_order' END AS reason
FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.o_orderkey = l.l_orderkey)
