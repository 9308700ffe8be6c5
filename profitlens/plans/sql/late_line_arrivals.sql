SELECT * FROM (
  SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, l_shipdate, l_ingested_at,
         CAST(floor((epoch_us(l_ingested_at) - CAST(l_shipdate - DATE '1970-01-01' AS BIGINT) * 86400000000)
                    / 86400000000.0) AS INTEGER) AS delay_days
  FROM order_lines
) WHERE delay_days > 7
