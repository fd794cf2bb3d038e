-- Negative net worth, zero income with high assets, or income above the truncated 99th percentile.
WITH f AS (
  SELECT application_id, finances.household_income AS household_income, finances.household_assets AS household_assets,
    finances.household_liabilities AS household_liabilities
  FROM applications WHERE finances IS NOT NULL
), p AS (SELECT coalesce(trunc(quantile_cont(household_income, 0.99)), 999999999) AS p99 FROM f),
t AS (
  SELECT application_id, 'NEGATIVE_NETWORTH' AS anomaly_type, household_income, household_assets, household_liabilities
  FROM f WHERE household_assets IS NOT NULL AND household_liabilities IS NOT NULL
    AND household_assets - household_liabilities < -50000
  UNION ALL
  SELECT application_id, 'ZERO_INCOME_HIGH_ASSETS', household_income, household_assets, household_liabilities
  FROM f WHERE (household_income IS NULL OR household_income = 0) AND household_assets > 500000
  UNION ALL
  SELECT application_id, 'INCOME_OUTLIER', household_income, household_assets, household_liabilities
  FROM f, p WHERE household_income > p.p99
)
SELECT * FROM t
