-- Current version of every purchase order: the row with the greatest ingest time.
SELECT order_id, batch_id, component, site, quantity, supplier, lead_time_days, order_date, expected_delivery, _ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC) AS rn FROM erp_orders)
WHERE rn = 1
