WITH before AS ({report}), after AS ({corrected})
SELECT coalesce(a.s_nationkey, b.s_nationkey) AS s_nationkey, coalesce(a.n_name, b.n_name) AS n_name,
       coalesce(a.order_year, b.order_year) AS order_year,
       CASE WHEN b.s_nationkey IS NULL THEN 'added' WHEN a.s_nationkey IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.total_profit AS total_before, a.total_profit AS total_after
FROM before b FULL JOIN after a
  ON a.s_nationkey = b.s_nationkey AND a.n_name = b.n_name AND a.order_year IS NOT DISTINCT FROM b.order_year
WHERE a.s_nationkey IS NULL OR b.s_nationkey IS NULL OR a.total_profit IS DISTINCT FROM b.total_profit
