SELECT o_orderkey, o_orderdate FROM order_headers
