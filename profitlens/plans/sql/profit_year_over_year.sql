WITH r AS ({report})
SELECT cur.s_nationkey, cur.n_name, cur.order_year, cur.total_profit,
       prev.total_profit AS prev_total_profit,
       CAST(cur.total_profit - prev.total_profit AS DECIMAL(38,4)) AS change
FROM r AS cur
LEFT JOIN r AS prev
  ON prev.s_nationkey = cur.s_nationkey AND prev.n_name = cur.n_name AND prev.order_year = cur.order_year - 1
WHERE cur.order_year IS NOT NULL
