SELECT r.r_regionkey, r.r_name, CAST(year(lp.o_orderdate) AS INTEGER) AS order_year,
       CAST(sum(lp.profit_margin) AS DECIMAL(38,4)) AS total_profit
FROM ({lines}) AS lp
JOIN nation_codes n2 ON n2.n_nationkey = lp.s_nationkey
JOIN region_codes r ON r.r_regionkey = n2.n_regionkey
GROUP BY 1, 2, 3
