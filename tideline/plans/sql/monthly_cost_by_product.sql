-- Month × product usage over the 90 days before 2024-04-01, zero where a product has no usage in a month.
WITH b AS (
  SELECT date_trunc('month', usage_date)::DATE AS month, billing_origin_product, usage_quantity
  FROM billing_usage WHERE usage_date >= DATE '2024-04-01' - INTERVAL 90 DAY
), s AS (SELECT month, billing_origin_product, sum(usage_quantity) AS u FROM b GROUP BY 1, 2)
SELECT m.month, p.billing_origin_product, round(coalesce(s.u, 0), 2) AS total_units
FROM (SELECT DISTINCT month FROM b) m CROSS JOIN (SELECT DISTINCT billing_origin_product FROM b) p
LEFT JOIN s ON s.month = m.month AND s.billing_origin_product = p.billing_origin_product
