WITH known AS (
    SELECT * FROM ({priced}) WHERE profit IS NOT NULL
), t AS (
    SELECT s_nationkey, n_name, order_year, l_partkey, sum(l_quantity) AS q, sum(revenue) AS r, sum(cost) AS c
    FROM known GROUP BY ALL
), years AS (
    SELECT DISTINCT s_nationkey, n_name, order_year FROM t
), pairs AS (
    SELECT y.* FROM years y JOIN years z ON z.s_nationkey = y.s_nationkey AND z.n_name = y.n_name AND z.order_year = y.order_year - 1
), parts AS (
    SELECT p.s_nationkey, p.n_name, p.order_year, part,
           coalesce(b.q, 0) AS q0, coalesce(b.r, 0) AS r0, coalesce(b.c, 0) AS c0,
           coalesce(a.q, 0) AS q1, coalesce(a.r, 0) AS r1, coalesce(a.c, 0) AS c1
    FROM pairs p
    JOIN (SELECT DISTINCT s_nationkey AS nation, n_name AS name, l_partkey AS part FROM t) ON nation = p.s_nationkey AND name = p.n_name
    LEFT JOIN t a ON a.s_nationkey = p.s_nationkey AND a.n_name = p.n_name AND a.order_year = p.order_year AND a.l_partkey = part
    LEFT JOIN t b ON b.s_nationkey = p.s_nationkey AND b.n_name = p.n_name AND b.order_year = p.order_year - 1 AND b.l_partkey = part
), effects AS (
    SELECT s_nationkey, n_name, order_year,
           sum((r1 - c1) - (r0 - c0)) AS profit_change,
           coalesce(sum(CAST(r1 AS DOUBLE) - CAST(r0 AS DOUBLE) * q1 / q0) FILTER (WHERE q0 <> 0 AND q1 <> 0), 0) AS price_effect,
           coalesce(sum(CAST(c0 AS DOUBLE) * q1 / q0 - CAST(c1 AS DOUBLE)) FILTER (WHERE q0 <> 0 AND q1 <> 0), 0) AS cost_effect,
           coalesce(sum(CAST(r0 - c0 AS DOUBLE) * (CAST(q1 AS DOUBLE) / q0 - 1)) FILTER (WHERE q0 <> 0 AND q1 <> 0), 0) AS quantity_effect,
           coalesce(sum((r1 - c1) - (r0 - c0)) FILTER (WHERE q0 = 0 OR q1 = 0), 0) AS range_effect
    FROM parts GROUP BY ALL
)
SELECT s_nationkey, n_name, order_year, CAST(profit_change AS DECIMAL(38,4)) AS profit_change,
       CASE WHEN abs(price_effect) < 0.005 THEN 0 ELSE price_effect END AS price_effect,
       CASE WHEN abs(cost_effect) < 0.005 THEN 0 ELSE cost_effect END AS cost_effect,
       CASE WHEN abs(quantity_effect) < 0.005 THEN 0 ELSE quantity_effect END AS quantity_effect,
       CAST(range_effect AS DECIMAL(38,4)) AS range_effect
FROM effects
