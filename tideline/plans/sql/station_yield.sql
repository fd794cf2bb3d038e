-- Per batch and station: events, defects, yield share, errors and first/last event time.
WITH e AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY _ingested_at) AS rn FROM telemetry)
  WHERE rn = 1
), b AS (
  SELECT "timestamp", asset_id || '-' || strftime(timezone('UTC', "timestamp"), '%Y%m%d') AS batch_id,
    CASE WHEN spindle_rpm < 3000 THEN 'LOAD' WHEN spindle_rpm < 6000 THEN 'ROUGH' WHEN spindle_rpm < 9000 THEN 'FINISH'
         WHEN spindle_rpm < 11000 THEN 'INSPECT' ELSE 'PACK' END AS station,
    CASE WHEN tool_wear_index > 0.9 THEN 'ERROR' WHEN feed_rate < 50 THEN 'IDLE' ELSE 'IN_PROGRESS' END AS status,
    CASE WHEN vibration_hz > 50 THEN 'VIBRATION_HIGH' WHEN temp_c > 85 THEN 'OVERHEAT'
         WHEN tool_wear_index > 0.9 THEN 'TOOL_WEAR' ELSE 'NONE' END AS defect_flag
  FROM e
)
SELECT batch_id, station, count(*) AS events, count(*) FILTER (WHERE defect_flag <> 'NONE') AS defects,
  round(100.0 * (count(*) - count(*) FILTER (WHERE defect_flag <> 'NONE')) / count(*), 2) AS yield_pct,
  count(*) FILTER (WHERE status = 'ERROR') AS errors, min("timestamp") AS first_event, max("timestamp") AS last_event
FROM b WHERE batch_id IS NOT NULL GROUP BY 1, 2
