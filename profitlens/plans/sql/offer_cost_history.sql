-- day by day: the latest record of each offer and day, then runs of days with equal cost
WITH last_day AS (
    SELECT greatest(max(oc_validfrom), max(oc_validto)) + 1 AS open_day FROM offer_costs
), days AS (
    SELECT oc_partkey, oc_suppkey, CAST(u.day AS DATE) AS day, arg_max_null(oc_supplycost, oc_costkey) AS cost
    FROM offer_costs, last_day, unnest(range(oc_validfrom, least(coalesce(oc_validto, open_day), open_day) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS u(day)
    GROUP BY ALL
), runs AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY oc_partkey, oc_suppkey, cost ORDER BY day) AS INTEGER) AS run FROM days
)
SELECT oc_partkey, oc_suppkey, min(day) AS valid_from,
       CASE WHEN max(day) < (SELECT open_day FROM last_day) THEN max(day) END AS valid_to, cost AS supply_cost
FROM runs GROUP BY oc_partkey, oc_suppkey, cost, run
