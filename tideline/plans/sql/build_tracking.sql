-- Build-station event per distinct telemetry reading.
SELECT event_id, "timestamp",
  asset_id || '-' || strftime(timezone('UTC', "timestamp"), '%Y%m%d') AS batch_id,
  CASE WHEN spindle_rpm < 3000 THEN 'LOAD' WHEN spindle_rpm < 6000 THEN 'ROUGH' WHEN spindle_rpm < 9000 THEN 'FINISH'
       WHEN spindle_rpm < 11000 THEN 'INSPECT' ELSE 'PACK' END AS station,
  site,
  CASE WHEN tool_wear_index > 0.9 THEN 'ERROR' WHEN feed_rate < 50 THEN 'IDLE' ELSE 'IN_PROGRESS' END AS status,
  CASE WHEN vibration_hz > 50 THEN 'VIBRATION_HIGH' WHEN temp_c > 85 THEN 'OVERHEAT'
       WHEN tool_wear_index > 0.9 THEN 'TOOL_WEAR' ELSE 'NONE' END AS defect_flag
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY _ingested_at) AS rn FROM telemetry)
WHERE rn = 1
