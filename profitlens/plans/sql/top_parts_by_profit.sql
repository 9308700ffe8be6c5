WITH t AS (
  SELECT p_partkey, p_name, CAST(sum(profit_margin) AS DECIMAL(38,4)) AS total_profit
  FROM ({lines}) AS lp GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY total_profit DESC, p_partkey) AS rk FROM t WHERE total_profit IS NOT NULL
)
SELECT CAST(rk AS INTEGER) AS profit_rank, p_partkey, p_name, total_profit FROM ranked WHERE rk <= 10
