WITH parts AS (SELECT p_partkey FROM part_catalog WHERE contains(p_name, 'green')),
offers AS (SELECT ps_partkey, ps_suppkey FROM parts JOIN part_offers ON ps_partkey = p_partkey),
sups AS (SELECT ps_partkey, ps_suppkey, s_nationkey FROM offers JOIN suppliers ON s_suppkey = ps_suppkey),
nats AS (SELECT ps_partkey, ps_suppkey FROM sups JOIN nation_codes ON n_nationkey = s_nationkey),
lins AS (SELECT l_orderkey FROM nats JOIN order_lines ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey),
ords AS (SELECT 1 FROM lins JOIN order_headers ON o_orderkey = l_orderkey)
SELECT 1 AS stage_order, 'matching_parts' AS stage, (SELECT count(*) FROM parts) AS row_count
UNION ALL SELECT 2, 'offers', (SELECT count(*) FROM offers)
UNION ALL SELECT 3, 'suppliers', (SELECT count(*) FROM sups)
UNION ALL SELECT 4, 'nations', (SELECT count(*) FROM nats)
UNION ALL SELECT 5, 'lines', (SELECT count(*) FROM lins)
UNION ALL SELECT 6, 'orders', (SELECT count(*) FROM ords)
