WITH pts AS (
  SELECT s_nationkey, n_name, CAST(order_year AS DOUBLE) AS x, CAST(total_profit AS DOUBLE) AS y, order_year
  FROM ({report}) AS r
  WHERE order_year IS NOT NULL AND total_profit IS NOT NULL
), m AS (
  SELECT s_nationkey, n_name, avg(x) AS mx, avg(y) AS my, count(*) AS points, max(order_year) + 1 AS next_year
  FROM pts GROUP BY 1, 2
), f AS (
  SELECT p.s_nationkey, p.n_name, m.points, m.next_year, m.mx, m.my,
         CASE WHEN sum((p.x - m.mx) * (p.x - m.mx)) > 0
              THEN sum((p.x - m.mx) * (p.y - m.my)) / sum((p.x - m.mx) * (p.x - m.mx)) END AS slope
  FROM pts p JOIN m ON m.s_nationkey = p.s_nationkey AND m.n_name = p.n_name
  GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT s_nationkey, n_name, points, slope, my - slope * mx AS intercept, CAST(next_year AS INTEGER) AS next_year,
       (my - slope * mx) + slope * next_year AS forecast
FROM f
