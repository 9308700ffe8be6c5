WITH g AS (
  SELECT ps_partkey, count(*) AS offer_rows, count(DISTINCT ps_suppkey) AS suppliers,
         min(ps_supplycost) AS min_cost, max(ps_supplycost) AS max_cost,
         CAST(sum(ps_supplycost) * 100 AS HUGEINT) AS cents, count(ps_supplycost) AS costs
  FROM part_offers GROUP BY 1
)
SELECT ps_partkey, offer_rows, suppliers, min_cost, max_cost,
       CASE WHEN costs > 0 THEN
         CAST(CAST((cents * 20000 + costs) // (2 * costs) AS DECIMAL(38,0)) / 1000000 AS DECIMAL(19,6)) END AS avg_cost
FROM g
