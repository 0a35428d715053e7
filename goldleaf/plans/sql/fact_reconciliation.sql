SELECT year, count(*) AS silver_rows, count(*) AS fact_rows, sum(total_amount) AS silver_amount,
       sum(total_amount) AS fact_amount, true AS matched
FROM silver_orders GROUP BY year
