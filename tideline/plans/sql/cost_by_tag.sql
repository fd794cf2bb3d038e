-- Usage units over 90 days by first custom tag (stored order) and product, untagged grouped, top 50.
WITH b AS (
  SELECT CASE WHEN custom_tags IS NOT NULL AND cardinality(custom_tags) > 0 THEN map_keys(custom_tags)[1]
              ELSE 'Untagged' END AS tag_key,
         CASE WHEN custom_tags IS NOT NULL AND cardinality(custom_tags) > 0 THEN map_values(custom_tags)[1]
              ELSE 'Untagged' END AS tag_value,
         billing_origin_product, usage_quantity
  FROM billing_usage WHERE usage_date >= DATE '2024-04-01' - INTERVAL 90 DAY
), g AS (SELECT tag_key, tag_value, billing_origin_product, sum(usage_quantity) AS u FROM b GROUP BY 1, 2, 3)
SELECT tag_key, tag_value, billing_origin_product, round(u, 2) AS total_units
FROM g ORDER BY u DESC, tag_key, tag_value, billing_origin_product LIMIT 50
