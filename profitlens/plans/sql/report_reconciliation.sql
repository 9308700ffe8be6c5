WITH lp AS ({lines}), r AS ({report}),
a AS (SELECT count(*) AS line_count, count(*) - count(profit_margin) AS null_profit_lines,
             CAST(sum(profit_margin) AS DECIMAL(38,4)) AS line_profit_sum FROM lp),
b AS (SELECT CAST(sum(total_profit) AS DECIMAL(38,4)) AS report_total, count(*) AS report_rows FROM r)
SELECT line_count, null_profit_lines, line_profit_sum, report_total, report_rows,
       line_profit_sum = report_total AS balanced
FROM a, b
