SELECT o_orderkey, CAST(year(o_orderdate) AS INTEGER) AS order_year FROM order_headers
