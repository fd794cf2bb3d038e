-- Defect Pareto of build events in the 30 days before 2024-04-01.
WITH e AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY _ingested_at) AS rn FROM telemetry)
  WHERE rn = 1
), b AS (
  SELECT "timestamp", CASE WHEN vibration_hz > 50 THEN 'VIBRATION_HIGH' WHEN temp_c > 85 THEN 'OVERHEAT'
         WHEN tool_wear_index > 0.9 THEN 'TOOL_WEAR' ELSE 'NONE' END AS defect_flag
  FROM e
), c AS (
  SELECT defect_flag, count(*) AS defect_count FROM b
  WHERE defect_flag <> 'NONE' AND CAST(timezone('UTC', "timestamp") AS DATE) >= DATE '2024-04-01' - INTERVAL 30 DAY GROUP BY 1
)
SELECT defect_flag, defect_count, round(100.0 * defect_count / sum(defect_count) OVER (), 1) AS pct,
  row_number() OVER (ORDER BY defect_count DESC, defect_flag)::INT AS rank,
  round(100.0 * sum(defect_count) OVER (ORDER BY defect_count DESC, defect_flag ROWS UNBOUNDED PRECEDING)
        / sum(defect_count) OVER (), 1) AS cumulative_pct
FROM c
