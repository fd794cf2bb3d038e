-- Deviation from the specification midpoint and out-of-spec flag per distinct inspection.
SELECT inspection_id, "timestamp", asset_id, site,
  round(measurement_um - (spec_upper_um + spec_lower_um) / 2, 4) AS deviation_um,
  (measurement_um > spec_upper_um OR measurement_um < spec_lower_um) AS is_out_of_spec,
  inspection_method
FROM (SELECT *, row_number() OVER (PARTITION BY inspection_id ORDER BY _ingested_at) AS rn FROM inspections)
WHERE rn = 1
