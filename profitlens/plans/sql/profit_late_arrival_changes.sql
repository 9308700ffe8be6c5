WITH tagged AS (
  SELECT p.s_nationkey, p.n_name, CAST(year(o.o_orderdate) AS INTEGER) AS order_year,
         l.l_extendedprice * (1 - l.l_discount) - p.ps_supplycost * l.l_quantity AS profit_margin,
         coalesce(floor((epoch_us(l.l_ingested_at) - CAST(l.l_shipdate - DATE '1970-01-01' AS BIGINT) * 86400000000)
                        / 86400000000.0) > 7, false) AS late
  FROM (
    SELECT pc.p_partkey, ps.ps_suppkey, ps.ps_supplycost, s.s_nationkey, n.n_name
    FROM part_catalog pc
    JOIN part_offers ps ON ps.ps_partkey = pc.p_partkey
    JOIN suppliers s ON s.s_suppkey = ps.ps_suppkey
    JOIN nation_codes n ON n.n_nationkey = s.s_nationkey
    WHERE contains(pc.p_name, 'green')
  ) AS p
  JOIN order_lines l ON l.l_partkey = p.p_partkey AND l.l_suppkey = p.ps_suppkey
  JOIN order_headers o ON o.o_orderkey = l.l_orderkey
),
grouped AS (
  SELECT s_nationkey, n_name, order_year,
         CAST(sum(CASE WHEN NOT late THEN profit_margin END) AS DECIMAL(38,4)) AS on_time_total,
         CAST(sum(profit_margin) AS DECIMAL(38,4)) AS total_profit,
         CAST(sum(CASE WHEN late THEN profit_margin END) AS DECIMAL(38,4)) AS late_profit,
         CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_lines,
         count(*) FILTER (WHERE NOT late) AS on_time_lines
  FROM tagged
  GROUP BY s_nationkey, n_name, order_year
)
SELECT s_nationkey, n_name, order_year, on_time_total, total_profit, late_profit, late_lines,
       CASE WHEN on_time_lines = 0 THEN 'added' ELSE 'changed' END AS status
FROM grouped
WHERE on_time_lines = 0 OR on_time_total IS DISTINCT FROM total_profit
