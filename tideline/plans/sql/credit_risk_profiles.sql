-- Latest snapshot per account and date with delinquency, logistic default probability, tier and loss.
WITH s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id, snapshot_date ORDER BY _ingested_at DESC) AS rn
                 FROM account_snapshots) WHERE rn = 1
), f AS (
  SELECT *, regexp_matches(payment_history_12m, '[DL]') AS delinquency_flag FROM s
), p AS (
  SELECT *, round(1 / (1 + exp(-(-8 + 0.015 * (850 - coalesce(credit_score, 714)) + 2.5 * coalesce(dti_ratio, 0.35)
         + 1.8 * coalesce(utilization_ratio, 0.30) + 1.2 * delinquency_flag::INT))), 6) AS default_probability FROM f
)
SELECT account_id, snapshot_date, customer_id, business_line, credit_score, dti_ratio, utilization_ratio,
  payment_history_12m, delinquency_flag, default_probability,
  CASE WHEN credit_score >= 720 THEN 'Prime' WHEN credit_score >= 660 THEN 'Near-Prime'
       WHEN credit_score >= 580 THEN 'Subprime' ELSE 'Deep-Subprime' END AS risk_tier,
  round(coalesce(balance, 0) * default_probability * 0.45, 2) AS expected_loss
FROM p
