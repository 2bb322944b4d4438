WITH measured AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(total_kwh, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(total_kwh, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_replace(total_kwh, '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS kwh, CASE WHEN regexp_full_match(regexp_replace(total_therms, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(total_therms, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_replace(total_therms, '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS therms
  FROM usage_records
),
clean AS (
  SELECT * FROM measured
  WHERE community_area_name IS NOT NULL AND building_type IS NOT NULL
    AND (average_building_age IS NOT NULL AND isfinite(average_building_age)) AND (kwh IS NOT NULL AND NOT isnan(kwh)) AND (therms IS NOT NULL AND NOT isnan(therms))
),
totals AS (SELECT building_type, sum(kwh) AS total_kwh, sum(therms) AS total_therms FROM clean GROUP BY building_type)
SELECT building_type, total_kwh, total_therms, CASE WHEN total_kwh IS NULL THEN NULL WHEN total_kwh >= 1000000 THEN CAST(CAST(CAST(total_kwh / 1000000.0 AS VARCHAR) AS DECIMAL(38,1)) AS VARCHAR) || 'M' WHEN total_kwh >= 1000 THEN CAST(CAST(CAST(total_kwh / 1000.0 AS VARCHAR) AS DECIMAL(38,1)) AS VARCHAR) || 'K' ELSE CAST(CAST(CAST(total_kwh AS VARCHAR) AS DECIMAL(38,0)) AS VARCHAR) END AS kwh_label, CASE WHEN total_therms IS NULL THEN NULL WHEN total_therms >= 1000000 THEN CAST(CAST(CAST(total_therms / 1000000.0 AS VARCHAR) AS DECIMAL(38,1)) AS VARCHAR) || 'M' WHEN total_therms >= 1000 THEN CAST(CAST(CAST(total_therms / 1000.0 AS VARCHAR) AS DECIMAL(38,1)) AS VARCHAR) || 'K' ELSE CAST(CAST(CAST(total_therms AS VARCHAR) AS DECIMAL(38,0)) AS VARCHAR) END AS therms_label
FROM totals
