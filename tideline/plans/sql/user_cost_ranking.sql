-- Estimated compute cost per user over the last 30 days, top 12, finished and failed side by side.
WITH a AS (
  SELECT executed_by, execution_status, count(*) AS cnt,
    round(sum(coalesce(total_duration_ms, 0)) / 60000.0, 2) AS total_minutes
  FROM query_history WHERE start_time > TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 30 DAY GROUP BY 1, 2
), u AS (
  SELECT executed_by, round(0.07 * sum(total_minutes), 2) AS est_cost, sum(cnt)::BIGINT AS queries,
    coalesce(sum(cnt) FILTER (WHERE execution_status = 'FINISHED'), 0)::BIGINT AS finished,
    coalesce(sum(cnt) FILTER (WHERE execution_status = 'FAILED'), 0)::BIGINT AS failed
  FROM a WHERE executed_by IS NOT NULL GROUP BY 1
)
SELECT executed_by, row_number() OVER (ORDER BY est_cost DESC, executed_by)::INT AS rank, est_cost, queries, finished, failed
FROM u ORDER BY est_cost DESC, executed_by LIMIT 12
