-- Card fraud score: lower-median home, acos distance, 1-hour velocity on whole
-- seconds, gap to the previous transaction, channel risk.
WITH t AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY _ingested_at) AS rn FROM card_txns
  ) WHERE rn = 1
), home AS (
  SELECT customer_id, quantile_disc(location_lat, 0.5) AS hlat, quantile_disc(location_lon, 0.5) AS hlon
  FROM t WHERE customer_id IS NOT NULL GROUP BY customer_id
), f AS (
  SELECT t.*, floor(epoch(t."timestamp"))::BIGINT AS sec,
    CASE WHEN location_lat IS NOT NULL AND location_lon IS NOT NULL AND hlat IS NOT NULL AND hlon IS NOT NULL
      THEN 6371 * acos(greatest(-1, least(1, sin(radians(hlat)) * sin(radians(location_lat))
           + cos(radians(hlat)) * cos(radians(location_lat)) * cos(radians(location_lon) - radians(hlon)))))
      ELSE 0 END AS distance_from_home
  FROM t LEFT JOIN home USING (customer_id)
), g AS (
  SELECT *,
    count(*) OVER (PARTITION BY customer_id ORDER BY sec RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW)::INT AS velocity_1h,
    coalesce(sec - lag(sec) OVER (PARTITION BY customer_id ORDER BY "timestamp", transaction_id), 86400)::INT AS time_since_last_txn
  FROM f
), s AS (
  SELECT *, CASE WHEN amount IS NULL THEN NULL ELSE round(0.25 * coalesce(device_risk_score, 0) + 0.2 * least(amount / 10000, 1)
     + 0.2 * least(velocity_1h / 5.0, 1) + 0.15 * least(distance_from_home / 500, 1)
     + 0.1 * greatest(0, 1 - time_since_last_txn / 300.0)
     + 0.1 * CASE channel WHEN 'Mobile App' THEN 0.3 WHEN 'Web Banking' THEN 0.35 WHEN 'ATM' THEN 0.5
                          WHEN 'Branch' THEN 0.1 WHEN 'Wire Transfer' THEN 0.7 WHEN 'ACH' THEN 0.4 ELSE 0.3 END, 4) END AS fraud_score
  FROM g
)
SELECT transaction_id, "timestamp", account_id, customer_id, channel, merchant_category, amount, velocity_1h,
  distance_from_home, time_since_last_txn, fraud_score, fraud_score >= 0.7 AS is_fraud,
  CASE WHEN fraud_score >= 0.7 THEN CASE channel WHEN 'Mobile App' THEN 'card_not_present'
    WHEN 'Web Banking' THEN 'card_not_present' WHEN 'ATM' THEN 'counterfeit' WHEN 'Branch' THEN 'first_party'
    WHEN 'Wire Transfer' THEN 'account_takeover' WHEN 'ACH' THEN 'synthetic_identity' END END AS fraud_type,
  fraud_score >= 0.85 AS blocked
FROM s
