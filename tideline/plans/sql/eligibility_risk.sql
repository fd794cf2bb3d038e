-- Yes-answer counts per question group, risk tier and flagged key questions (null answers count as no).
WITH e AS (SELECT application_id, eligibility.* FROM applications WHERE eligibility IS NOT NULL),
u AS (
  SELECT * FROM (UNPIVOT e ON COLUMNS(* EXCLUDE (application_id)) INTO NAME q VALUE ans)
), a AS (
  SELECT application_id, CAST(substr(q, 2) AS INTEGER) AS n, coalesce(ans, false) AS yes FROM u
  UNION ALL
  SELECT application_id, 0, false FROM e   -- keeps applications whose answers are all null
)
SELECT application_id,
  count(*) FILTER (WHERE yes AND n BETWEEN 22 AND 41)::INT AS criminal_flag_count,
  count(*) FILTER (WHERE yes AND n BETWEEN 42 AND 55)::INT AS security_flag_count,
  count(*) FILTER (WHERE yes AND (n BETWEEN 10 AND 21 OR n BETWEEN 67 AND 78))::INT AS immigration_flag_count,
  count(*) FILTER (WHERE yes AND n BETWEEN 68 AND 71)::INT AS fraud_flag_count,
  count(*) FILTER (WHERE yes AND (n BETWEEN 10 AND 55 OR n BETWEEN 67 AND 86))::INT AS total_yes_count,
  CASE WHEN bool_or(yes AND n IN (26, 27, 36, 37, 41, 42, 53)) THEN 'CRITICAL'
       WHEN bool_or(yes AND n IN (22, 24, 30, 70, 74)) THEN 'HIGH'
       WHEN count(*) FILTER (WHERE yes AND n BETWEEN 10 AND 15) > 2 THEN 'MEDIUM'
       WHEN bool_or(yes AND n BETWEEN 10 AND 15) THEN 'LOW'
       ELSE 'CLEAN' END AS risk_tier,
  coalesce(string_agg('q' || n::VARCHAR, ',' ORDER BY n)
    FILTER (WHERE yes AND n IN (10, 11, 12, 13, 14, 15, 22, 24, 26, 27, 30, 36, 37, 41, 42, 53, 68, 69, 70, 74, 75, 76)), '')
    AS flagged_questions
FROM a GROUP BY application_id
