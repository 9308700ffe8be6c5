SELECT s_nationkey, n_name, CAST(year(o_orderdate) AS INTEGER) AS order_year,
       CAST(month(o_orderdate) AS INTEGER) AS order_month, CAST(sum(profit_margin) AS DECIMAL(38,4)) AS total_profit
FROM ({lines}) AS lp
GROUP BY 1, 2, 3, 4
