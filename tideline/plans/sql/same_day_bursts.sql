-- Filing dates whose count exceeds mean + 3 sample standard deviations of daily counts.
WITH d AS (
  SELECT try_strptime(filing_date, '%Y-%m-%d')::DATE AS filing_date FROM applications
), c AS (
  SELECT filing_date, count(*) AS app_count FROM d WHERE filing_date IS NOT NULL GROUP BY 1
), s AS (SELECT avg(app_count) AS m, stddev_samp(app_count) AS sd FROM c)
SELECT filing_date, app_count, round((app_count - m) / sd, 2) AS z_score
FROM c, s WHERE sd IS NOT NULL AND sd > 0 AND app_count > m + 3 * sd
