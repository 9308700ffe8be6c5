SELECT s_nationkey, n_name, CAST(year(o_orderdate) AS INTEGER) AS order_year,
       CAST(sum(profit_margin) AS DECIMAL(38,4)) AS total_profit,
       CAST(sum(CASE WHEN profit_margin IS NOT NULL THEN l_extendedprice * (1 - l_discount) END) AS DECIMAL(38,4))
         AS total_revenue,
       CASE WHEN sum(CASE WHEN profit_margin IS NOT NULL THEN l_extendedprice * (1 - l_discount) END) <> 0
            THEN CAST(sum(profit_margin) AS DOUBLE)
                 / CAST(sum(CASE WHEN profit_margin IS NOT NULL THEN l_extendedprice * (1 - l_discount) END) AS DOUBLE)
       END AS margin_ratio
FROM ({lines}) AS lp
GROUP BY 1, 2, 3
