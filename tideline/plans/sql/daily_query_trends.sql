-- Per day of the last 30 days before 2024-04-01: statements, outcomes, data read and minutes.
SELECT CAST(timezone('UTC', "start_time") AS DATE) AS query_date, count(*) AS total_queries,
  count(*) FILTER (WHERE execution_status = 'FINISHED') AS succeeded,
  count(*) FILTER (WHERE execution_status = 'FAILED') AS failed,
  round(sum(coalesce(read_bytes, 0)) / 1073741824, 4) AS read_gb,
  sum(coalesce(read_rows, 0))::BIGINT AS read_rows,
  round(sum(coalesce(total_duration_ms, 0)) / 60000.0, 2) AS total_minutes,
  CASE WHEN count(*) > 500 THEN 'HIGH' WHEN count(*) > 50 THEN 'MEDIUM' ELSE 'LOW' END AS level
FROM query_history WHERE start_time > TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 30 DAY
GROUP BY 1
