-- Day-1, day-7 and day-30 retention of first-seen cohorts per game.
WITH e AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY _ingested_at) AS rn FROM player_events)
  WHERE rn = 1
), d AS (SELECT DISTINCT player_id, game_title, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM e),
c AS (SELECT player_id, game_title, min(d) AS cohort_date FROM d GROUP BY 1, 2),
r AS (
  SELECT c.player_id, c.game_title, c.cohort_date,
    max((d.d - c.cohort_date = 1)::INT) AS r1, max((d.d - c.cohort_date = 7)::INT) AS r7,
    max((d.d - c.cohort_date = 30)::INT) AS r30
  FROM c JOIN d USING (player_id, game_title) GROUP BY 1, 2, 3
)
SELECT cohort_date, game_title, round(sum(r1) / count(*), 4) AS d1_retention,
  round(sum(r7) / count(*), 4) AS d7_retention, round(sum(r30) / count(*), 4) AS d30_retention,
  count(*)::INT AS cohort_size
FROM r GROUP BY 1, 2
