-- Usage units per billing product over the 90 days before 2024-04-01, with share of the total.
WITH b AS (SELECT * FROM billing_usage WHERE usage_date >= DATE '2024-04-01' - INTERVAL 90 DAY),
g AS (SELECT billing_origin_product, sum(usage_quantity) AS u, count(DISTINCT usage_date) AS active_days FROM b GROUP BY 1)
SELECT billing_origin_product, round(u, 2) AS total_units, active_days, round(100.0 * u / sum(u) OVER (), 2) AS share_pct
FROM g
