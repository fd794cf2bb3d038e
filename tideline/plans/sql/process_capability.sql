-- Hourly capability per normalised site, asset and specification band.
WITH i AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY inspection_id ORDER BY _ingested_at) AS rn FROM inspections)
  WHERE rn = 1 AND "timestamp" IS NOT NULL AND measurement_um IS NOT NULL AND spec_upper_um IS NOT NULL
    AND spec_lower_um IS NOT NULL
), g AS (
  SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS window_start, upper(trim(site)) AS site, asset_id, spec_lower_um,
    spec_upper_um, count(*) AS measurement_count, avg(measurement_um) AS mean_um, stddev_samp(measurement_um) AS std_um,
    min(measurement_um) AS min_um, max(measurement_um) AS max_um,
    count(*) FILTER (WHERE measurement_um > spec_upper_um OR measurement_um < spec_lower_um) AS out_of_spec_count
  FROM i GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, site, asset_id, spec_lower_um, spec_upper_um,
  measurement_count, mean_um, std_um, min_um, max_um, out_of_spec_count,
  out_of_spec_count / measurement_count AS out_of_spec_rate,
  CASE WHEN std_um IS NOT NULL AND std_um <> 0 THEN (spec_upper_um - spec_lower_um) / (6 * std_um) END AS cp,
  CASE WHEN std_um IS NOT NULL AND std_um <> 0
       THEN least(spec_upper_um - mean_um, mean_um - spec_lower_um) / (3 * std_um) END AS cpk
FROM g
