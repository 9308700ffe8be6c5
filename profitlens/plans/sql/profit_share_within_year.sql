WITH r AS ({report}), y AS (
  SELECT order_year, sum(total_profit) AS year_total FROM r WHERE order_year IS NOT NULL GROUP BY 1
)
SELECT r.s_nationkey, r.n_name, r.order_year, r.total_profit,
       CASE WHEN y.year_total <> 0 THEN CAST(r.total_profit AS DOUBLE) / CAST(y.year_total AS DOUBLE) END AS share
FROM r JOIN y ON y.order_year = r.order_year
