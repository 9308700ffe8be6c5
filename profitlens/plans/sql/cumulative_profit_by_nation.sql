WITH r AS ({report})
SELECT a.s_nationkey, a.n_name, a.order_year, a.total_profit,
       CAST(sum(b.total_profit) AS DECIMAL(38,4)) AS cumulative_profit
FROM r AS a
JOIN r AS b ON b.s_nationkey = a.s_nationkey AND b.n_name = a.n_name AND b.order_year <= a.order_year
WHERE a.order_year IS NOT NULL
GROUP BY 1, 2, 3, 4
