SELECT s_nationkey, n_name, CAST(year(day) AS INTEGER) AS order_year,
       CAST(sum(l_extendedprice * (1 - l_discount) - ps_supplycost * l_quantity) AS DECIMAL(38,4)) AS total_profit
FROM (
    SELECT o_orderkey AS order_id, o_orderdate AS day FROM order_headers
    WHERE o_orderkey NOT IN (SELECT ch_orderkey FROM order_changes)
    UNION ALL
    SELECT ch_orderkey, arg_max_null(ch_orderdate, ch_changekey) FROM order_changes
    GROUP BY ch_orderkey HAVING NOT arg_max(ch_removed, ch_changekey)
) AS dated
JOIN order_lines ON l_orderkey = order_id
JOIN part_offers ON ps_partkey = l_partkey AND ps_suppkey = l_suppkey
JOIN part_catalog ON p_partkey = l_partkey
JOIN suppliers ON s_suppkey = l_suppkey
JOIN nation_codes ON n_nationkey = s_nationkey
WHERE contains(p_name, 'green')
GROUP BY ALL
