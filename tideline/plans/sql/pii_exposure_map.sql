-- Exposure risk and remediation status per personal-data detection parsed from the landing lines.
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY arrived_at) AS rn
                 FROM landing_lines WHERE source = 'pii_detections') WHERE rn = 1
), ok AS (
  SELECT *, json(line) AS j FROM d WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), p AS (
  SELECT j ->> 'detection_id' AS detection_id,
    TRY_CAST(j ->> 'timestamp' AS TIMESTAMPTZ) AS "timestamp",
    j ->> 'table_name' AS table_name, j ->> 'column_name' AS column_name, j ->> 'pii_type' AS pii_type,
    CASE WHEN json_type(j, '$.confidence') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (j ->> 'confidence')::DOUBLE END AS confidence,
    CASE WHEN json_type(j, '$.record_count') IN ('UBIGINT', 'BIGINT') THEN (j ->> 'record_count')::BIGINT END AS record_count,
    CASE WHEN json_type(j, '$.masked') = 'BOOLEAN' THEN (j ->> 'masked')::BOOLEAN END AS masked,
    arrived_at, file_name, line_no
  FROM ok
), f AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY detection_id ORDER BY arrived_at, file_name, line_no) AS rn FROM p
  ) WHERE rn = 1
), r AS (
  SELECT *, CASE WHEN NOT masked AND confidence >= 0.9 AND record_count >= 100000 THEN 'Critical'
                 WHEN NOT masked AND confidence >= 0.75 THEN 'High'
                 WHEN masked AND confidence >= 0.9 THEN 'Medium' ELSE 'Low' END AS exposure_risk
  FROM f
)
SELECT detection_id, "timestamp", table_name, column_name, pii_type, confidence, record_count, masked, exposure_risk,
  CASE WHEN record_count < 100 THEN 'Acknowledged' WHEN masked AND exposure_risk = 'Low' THEN 'Remediated'
       WHEN masked AND exposure_risk IN ('Medium', 'High') THEN 'In Progress' ELSE 'Open' END AS remediation_status
FROM r
