-- Events and anomalous events per normalised site and machine type.
WITH e AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY _ingested_at) AS rn FROM telemetry)
  WHERE rn = 1
), s AS (
  SELECT upper(trim(site)) AS site, machine_type,
    CASE WHEN vibration_hz IS NULL OR temp_c IS NULL OR tool_wear_index IS NULL THEN NULL
         ELSE vibration_hz > 45 OR temp_c > 82 OR tool_wear_index > 0.85 END AS is_anomalous
  FROM e
)
SELECT site, machine_type, count(*) AS events, count(*) FILTER (WHERE is_anomalous) AS anomalous,
  count(*) FILTER (WHERE is_anomalous IS NULL) AS unknown,
  round(100.0 * count(*) FILTER (WHERE is_anomalous) / count(*), 2) AS anomaly_pct
FROM s GROUP BY ALL
