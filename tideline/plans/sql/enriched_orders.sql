-- Running stock per site and component (ties share), days of stock and status as of 2024-04-01.
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC) AS rn FROM erp_orders)
  WHERE rn = 1
), c AS (
  SELECT *, CASE WHEN order_date IS NOT NULL THEN sum(CASE WHEN order_date IS NOT NULL THEN coalesce(quantity, 0) END)
      OVER (PARTITION BY site, component ORDER BY order_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cum
  FROM o
), s AS (
  SELECT *, CASE WHEN order_date IS NOT NULL THEN
      CASE WHEN cum IS NULL THEN NULL
           ELSE greatest(cum - round(cum::DECIMAL(28,0) * 0.02::DECIMAL(10,6) * (DATE '2024-04-01' - order_date)::DECIMAL(10,0))::INT, 0) END END AS current_stock
  FROM c
), d AS (
  SELECT *, CASE WHEN order_date IS NOT NULL THEN round(current_stock::DECIMAL(28,0) / greatest(round(cum::DECIMAL(28,0) * 0.02::DECIMAL(10,6), 2), 1.00))::INT END
    AS days_of_stock
  FROM s
)
SELECT order_id, batch_id, component, site, quantity, supplier, lead_time_days, order_date, expected_delivery,
  current_stock::INT AS current_stock, days_of_stock,
  CASE WHEN days_of_stock IS NULL THEN NULL WHEN days_of_stock <= 7 THEN 'CRITICAL' WHEN days_of_stock <= 21 THEN 'LOW'
       ELSE 'OK' END AS stock_status
FROM d
