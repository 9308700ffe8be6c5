SELECT s_nationkey, n_name, CAST(year(o_orderdate) AS INTEGER) AS order_year, l_partkey, l_quantity,
       l_extendedprice * (1 - l_discount) AS revenue, cost * l_quantity AS cost,
       l_extendedprice * (1 - l_discount) - cost * l_quantity AS profit
FROM (
    SELECT l.*, head, o_orderdate, s_nationkey, n_name, arg_max_null(oc_supplycost, oc_costkey) AS cost
    FROM (SELECT row_number() OVER () AS line, * FROM order_lines) l
    JOIN (SELECT row_number() OVER () AS head, * FROM order_headers) ON o_orderkey = l_orderkey
    JOIN part_catalog ON p_partkey = l_partkey
    JOIN suppliers ON s_suppkey = l_suppkey
    JOIN nation_codes ON n_nationkey = s_nationkey
    JOIN offer_costs ON oc_partkey = l_partkey AND oc_suppkey = l_suppkey
     AND o_orderdate >= oc_validfrom AND (oc_validto IS NULL OR o_orderdate <= oc_validto)
    WHERE contains(p_name, 'green')
    GROUP BY ALL
)
