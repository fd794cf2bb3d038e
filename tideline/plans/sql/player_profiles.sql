-- Per player, game and region engagement profile with the rule churn score and lifetime value (as of 2024-04-01).
WITH e AS (
  SELECT *, DATE '2024-04-01' - CAST(timezone('UTC', "timestamp") AS DATE) AS d
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY _ingested_at) AS rn FROM player_events) WHERE rn = 1
), g AS (
  SELECT player_id, game_title, region, min(d)::INT AS days_since_last_login,
    count(*) FILTER (WHERE d <= 7 AND session_id IS NOT NULL) / 7.0 AS freq,
    count(*) FILTER (WHERE event_type = 'purchase' AND d <= 30)::INT AS purchase_count_30d,
    count(*) FILTER (WHERE event_type = 'social')::INT AS friend_count,
    max(level) AS max_level
  FROM e GROUP BY 1, 2, 3
), s AS (
  SELECT *,
    CASE WHEN purchase_count_30d >= 10 THEN 'Whale' WHEN purchase_count_30d >= 3 THEN 'Dolphin'
         WHEN purchase_count_30d >= 1 THEN 'Minnow' ELSE 'Free-to-Play' END AS segment,
    round(0.40 * greatest(0, least(1, days_since_last_login / 30.0)) + 0.25 * greatest(0, least(1, 1 - least(freq / 3, 1)))
        + 0.20 * greatest(0, least(1, 1 - least(purchase_count_30d / 5.0, 1)))
        + 0.15 * greatest(0, least(1, 1 - least(friend_count / 20.0, 1))), 4) AS churn_risk_score
  FROM g
)
SELECT player_id, game_title, region, segment, days_since_last_login, round(freq, 2) AS session_frequency_7d,
  purchase_count_30d, friend_count, round(15 * max_level, 1)::DOUBLE AS skill_rating, churn_risk_score,
  CASE WHEN churn_risk_score >= 0.8 THEN 'Critical' WHEN churn_risk_score >= 0.5 THEN 'High'
       WHEN churn_risk_score >= 0.3 THEN 'Medium' ELSE 'Low' END AS churn_risk_level,
  round(47.80 * CASE segment WHEN 'Whale' THEN 8 WHEN 'Dolphin' THEN 3 WHEN 'Minnow' THEN 1 ELSE 0.1 END
        * (1 - churn_risk_score), 2) AS ltv
FROM s
