-- Daily usage units split into SQL, jobs, all-purpose, pipeline and other products.
SELECT usage_date, round(sum(usage_quantity), 2) AS total_units,
  round(coalesce(sum(usage_quantity) FILTER (WHERE billing_origin_product = 'SQL'), 0), 2) AS sql_units,
  round(coalesce(sum(usage_quantity) FILTER (WHERE billing_origin_product = 'JOBS'), 0), 2) AS jobs_units,
  round(coalesce(sum(usage_quantity) FILTER (WHERE billing_origin_product = 'ALL_PURPOSE'), 0), 2) AS allpurpose_units,
  round(coalesce(sum(usage_quantity) FILTER (WHERE billing_origin_product = 'DLT'), 0), 2) AS dlt_units,
  round(coalesce(sum(usage_quantity) FILTER (WHERE billing_origin_product IS NULL
        OR billing_origin_product NOT IN ('SQL', 'JOBS', 'ALL_PURPOSE', 'DLT')), 0), 2) AS other_units
FROM billing_usage WHERE usage_date >= DATE '2024-04-01' - INTERVAL 90 DAY
GROUP BY 1
