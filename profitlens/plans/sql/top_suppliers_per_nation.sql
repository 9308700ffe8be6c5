WITH t AS (
  SELECT s_nationkey, n_name, ps_suppkey, CAST(sum(profit_margin) AS DECIMAL(38,4)) AS total_profit
  FROM ({lines}) AS lp GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY s_nationkey ORDER BY total_profit DESC, ps_suppkey) AS rk
  FROM t WHERE total_profit IS NOT NULL
)
SELECT s_nationkey, n_name, CAST(rk AS INTEGER) AS profit_rank, ps_suppkey, total_profit FROM ranked WHERE rk <= 5
