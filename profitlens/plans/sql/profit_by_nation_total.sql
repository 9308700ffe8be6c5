SELECT s_nationkey, n_name, CAST(sum(profit_margin) AS DECIMAL(38,4)) AS total_profit, count(*) AS line_count
FROM ({lines}) AS lp
GROUP BY 1, 2
