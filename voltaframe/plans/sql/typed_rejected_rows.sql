WITH measured AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(total_kwh, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(total_kwh, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_replace(total_kwh, '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS kwh, CASE WHEN regexp_full_match(regexp_replace(total_therms, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(total_therms, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_replace(total_therms, '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS therms FROM usage_records
),
reasoned AS (
  SELECT record_id, loaded_at, total_kwh, total_therms,
    CASE WHEN community_area_name IS NULL THEN 'missing_community'
         WHEN building_type IS NULL THEN 'missing_type'
         WHEN NOT (kwh IS NOT NULL AND NOT isnan(kwh)) THEN 'bad_kwh'
         WHEN NOT (therms IS NOT NULL AND NOT isnan(therms)) THEN 'bad_therms'
         WHEN NOT (average_building_age IS NOT NULL AND isfinite(average_building_age)) THEN 'bad_age' END AS reason
  FROM measured
)
SELECT record_id, loaded_at, reason, total_kwh, total_therms FROM reasoned WHERE reason IS NOT NULL
