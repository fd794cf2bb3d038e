-- Silver anomaly table: earliest delivery per event, three-threshold rule,
-- most deviating sensor (vibration, temp, wear, rpm tried in order; feed last).
WITH e AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY _ingested_at) AS rn FROM telemetry
  ) WHERE rn = 1
), d AS (
  SELECT *,
    abs(vibration_hz - 30) / 30 AS dv, abs(temp_c - 65) / 65 AS dt,
    abs(tool_wear_index - 0.5) / 0.5 AS dw, abs(spindle_rpm - 8000) / 8000 AS dr,
    abs(feed_rate - 250) / 250 AS df,
    (vibration_hz > 45)::int + (temp_c > 82)::int + (tool_wear_index > 0.85)::int AS nf,
    vibration_hz IS NULL OR temp_c IS NULL OR tool_wear_index IS NULL AS anynull
  FROM e
)
SELECT event_id, "timestamp", asset_id, site, machine_type, vibration_hz, temp_c, spindle_rpm,
  tool_wear_index, feed_rate,
  CASE WHEN anynull THEN NULL ELSE nf > 0 END AS is_anomalous,
  CASE WHEN anynull THEN NULL ELSE round(nf / 3.0, 4) END AS anomaly_confidence,
  CASE WHEN dv IS NOT NULL AND dt IS NOT NULL AND dw IS NOT NULL AND dr IS NOT NULL AND df IS NOT NULL
            AND dv >= dt AND dv >= dw AND dv >= dr AND dv >= df THEN 'vibration_hz'
       WHEN dt IS NOT NULL AND dw IS NOT NULL AND dr IS NOT NULL AND df IS NOT NULL
            AND dt >= dw AND dt >= dr AND dt >= df THEN 'temp_c'
       WHEN dw IS NOT NULL AND dr IS NOT NULL AND df IS NOT NULL AND dw >= dr AND dw >= df THEN 'tool_wear_index'
       WHEN dr IS NOT NULL AND df IS NOT NULL AND dr >= df THEN 'spindle_rpm'
       ELSE 'feed_rate' END AS top_driver,
  round(CASE WHEN dv IS NOT NULL AND dt IS NOT NULL AND dw IS NOT NULL AND dr IS NOT NULL AND df IS NOT NULL
            AND dv >= dt AND dv >= dw AND dv >= dr AND dv >= df THEN dv
       WHEN dt IS NOT NULL AND dw IS NOT NULL AND dr IS NOT NULL AND df IS NOT NULL
            AND dt >= dw AND dt >= dr AND dt >= df THEN dt
       WHEN dw IS NOT NULL AND dr IS NOT NULL AND df IS NOT NULL AND dw >= dr AND dw >= df THEN dw
       WHEN dr IS NOT NULL AND df IS NOT NULL AND dr >= df THEN dr
       ELSE df END, 4) AS top_driver_value
FROM d
