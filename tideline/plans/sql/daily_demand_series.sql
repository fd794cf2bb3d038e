-- Daily ordered quantity per site and component over current orders with all keys known.
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC) AS rn FROM erp_orders)
  WHERE rn = 1
)
SELECT site, component, order_date, sum(quantity)::BIGINT AS demand
FROM o WHERE site IS NOT NULL AND component IS NOT NULL AND order_date IS NOT NULL AND quantity IS NOT NULL
GROUP BY 1, 2, 3
