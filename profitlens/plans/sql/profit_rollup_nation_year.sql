SELECT 0 AS level, s_nationkey, n_name, CAST(year(o_orderdate) AS INTEGER) AS order_year,
       CAST(sum(profit_margin) AS DECIMAL(38,4)) AS total_profit
FROM ({lines}) AS lp GROUP BY 2, 3, 4
UNION ALL
SELECT 1, s_nationkey, n_name, NULL, CAST(sum(profit_margin) AS DECIMAL(38,4))
FROM ({lines}) AS lp GROUP BY 2, 3
UNION ALL
SELECT 2, NULL, NULL, NULL, CAST(sum(profit_margin) AS DECIMAL(38,4))
FROM ({lines}) AS lp
