SELECT 'lineitem' AS table_name, count(*) AS row_count FROM order_lines
UNION ALL SELECT 'orders', count(*) FROM order_headers
UNION ALL SELECT 'part', count(*) FROM part_catalog
UNION ALL SELECT 'supplier', count(*) FROM suppliers
UNION ALL SELECT 'nation', count(*) FROM nation_codes
UNION ALL SELECT 'partsupp', count(*) FROM part_offers
