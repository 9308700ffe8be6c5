WITH after AS (
  {report}
),
lines_once AS (
  SELECT DISTINCT * FROM order_lines
),
orders_once AS (
  SELECT DISTINCT * FROM order_headers
),
before AS (
  SELECT s.s_nationkey, n.n_name, CAST(year(o.o_orderdate) AS INTEGER) AS order_year,
         CAST(sum(l.l_extendedprice * (1 - l.l_discount) - ps.ps_supplycost * l.l_quantity) AS DECIMAL(38,4)) AS total_profit
  FROM part_catalog p
  JOIN part_offers ps ON ps.ps_partkey = p.p_partkey
  JOIN suppliers s ON s.s_suppkey = ps.ps_suppkey
  JOIN nation_codes n ON n.n_nationkey = s.s_nationkey
  JOIN lines_once l ON l.l_partkey = p.p_partkey AND l.l_suppkey = ps.ps_suppkey
  JOIN orders_once o ON o.o_orderkey = l.l_orderkey
  WHERE contains(p.p_name, 'green')
  GROUP BY s.s_nationkey, n.n_name, CAST(year(o.o_orderdate) AS INTEGER)
)
-- a side is missing exactly when its nation key is NULL: the inner joins never keep a NULL key
SELECT coalesce(b.s_nationkey, a.s_nationkey) AS s_nationkey,
       CASE WHEN b.s_nationkey IS NULL THEN a.n_name ELSE b.n_name END AS n_name,
       CASE WHEN b.s_nationkey IS NULL THEN a.order_year ELSE b.order_year END AS order_year,
       b.total_profit AS before_total_profit,
       a.total_profit AS after_total_profit,
       CASE WHEN b.s_nationkey IS NULL THEN 'added'
            WHEN a.s_nationkey IS NULL THEN 'removed'
            ELSE 'changed' END AS status
FROM before b
FULL OUTER JOIN after a
  ON b.s_nationkey IS NOT DISTINCT FROM a.s_nationkey
 AND b.n_name IS NOT DISTINCT FROM a.n_name
 AND b.order_year IS NOT DISTINCT FROM a.order_year
WHERE b.s_nationkey IS NULL OR a.s_nationkey IS NULL OR b.total_profit IS DISTINCT FROM a.total_profit
