SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, l_ingested_at
FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM part_offers ps WHERE ps.ps_partkey = l.l_partkey AND ps.ps_suppkey = l.l_suppkey)
