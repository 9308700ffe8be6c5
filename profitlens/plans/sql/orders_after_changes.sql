WITH latest AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY ch_orderkey ORDER BY ch_changekey DESC) = 1
)
SELECT * FROM order_headers WHERE o_orderkey NOT IN (SELECT ch_orderkey FROM latest)
UNION ALL
SELECT ch_orderkey, ch_custkey, ch_orderstatus, ch_totalprice, ch_orderdate, ch_orderpriority, ch_clerk,
       ch_shippriority, ch_comment
FROM latest WHERE NOT ch_removed
