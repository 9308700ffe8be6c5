SELECT CAST(year(o_orderdate) AS INTEGER) AS order_year, CAST(sum(profit_margin) AS DECIMAL(38,4)) AS total_profit
FROM ({lines}) AS lp
GROUP BY 1
