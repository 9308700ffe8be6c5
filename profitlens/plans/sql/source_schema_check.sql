WITH required(table_name, column_name) AS (
  VALUES ('part_catalog', 'p_partkey'), ('part_catalog', 'p_name'),
         ('part_offers', 'ps_partkey'), ('part_offers', 'ps_suppkey'), ('part_offers', 'ps_supplycost'),
         ('suppliers', 's_suppkey'), ('suppliers', 's_nationkey'),
         ('nation_codes', 'n_nationkey'), ('nation_codes', 'n_name'),
         ('order_lines', 'l_orderkey'), ('order_lines', 'l_partkey'), ('order_lines', 'l_suppkey'),
         ('order_lines', 'l_quantity'), ('order_lines', 'l_extendedprice'), ('order_lines', 'l_discount'),
         ('order_headers', 'o_orderkey'), ('order_headers', 'o_orderdate')
), stored AS (
  SELECT DISTINCT table_name, column_name, lower(data_type) AS t FROM information_schema.columns
)
SELECT r.table_name, r.column_name, s.column_name IS NOT NULL AS present,
       CASE s.t WHEN 'integer' THEN 'int' WHEN 'varchar' THEN 'string' ELSE s.t END AS data_type
FROM required r LEFT JOIN stored s ON s.table_name = r.table_name AND s.column_name = r.column_name
