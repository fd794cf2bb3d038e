-- Cost explorer lines over the 90 days before 2024-04-01, top 500 by usage.
WITH b AS (
  SELECT billing_origin_product, sku_name, usage_metadata.warehouse_id AS warehouse_id, usage_metadata.job_id AS job_id,
    usage_metadata.notebook_id AS notebook_id, usage_quantity, usage_date
  FROM billing_usage WHERE usage_date >= DATE '2024-04-01' - INTERVAL 90 DAY
), g AS (
  SELECT billing_origin_product, sku_name, warehouse_id, job_id, notebook_id, sum(usage_quantity) AS u,
    count(DISTINCT usage_date) AS active_days, min(usage_date) AS first_seen, max(usage_date) AS last_seen
  FROM b GROUP BY ALL
)
SELECT billing_origin_product, sku_name, warehouse_id, job_id, notebook_id, round(u, 4) AS total_units, active_days,
  first_seen, last_seen
FROM g ORDER BY u DESC, billing_origin_product NULLS FIRST, sku_name NULLS FIRST, warehouse_id NULLS FIRST,
  job_id NULLS FIRST, notebook_id NULLS FIRST LIMIT 500
