SELECT s_nationkey, n_name, order_year, CAST(sum(profit) AS DECIMAL(38,4)) AS total_profit
FROM ({priced}) GROUP BY ALL
