-- Per user and outcome over the last 30 days before 2024-04-01.
SELECT executed_by, execution_status, count(*) AS cnt,
  round(sum(coalesce(read_bytes, 0)) / 1073741824, 4) AS total_read_gb,
  sum(coalesce(read_rows, 0))::BIGINT AS total_rows,
  round(sum(coalesce(total_duration_ms, 0)) / 60000.0, 2) AS total_minutes
FROM query_history WHERE start_time > TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 30 DAY
GROUP BY 1, 2
