SELECT s_nationkey, n_name, CAST(year(l_shipdate) AS INTEGER) AS ship_year,
       CAST(sum(profit_margin) AS DECIMAL(38,4)) AS total_profit
FROM ({lines}) AS lp
GROUP BY 1, 2, 3
