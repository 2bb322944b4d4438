WITH measured AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(total_kwh, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(total_kwh, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_replace(total_kwh, '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS kwh, CASE WHEN regexp_full_match(regexp_replace(total_therms, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(total_therms, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_replace(total_therms, '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS therms
  FROM usage_records
),
clean AS (
  SELECT * FROM measured
  WHERE community_area_name IS NOT NULL AND building_type IS NOT NULL
    AND (average_building_age IS NOT NULL AND isfinite(average_building_age)) AND (kwh IS NOT NULL AND NOT isnan(kwh)) AND (therms IS NOT NULL AND NOT isnan(therms))
),
monthly AS (
  SELECT building_type, 1 AS month, kwh_jan AS k, therm_jan AS t FROM clean
  UNION ALL
  SELECT building_type, 2 AS month, kwh_feb AS k, therm_feb AS t FROM clean
  UNION ALL
  SELECT building_type, 3 AS month, kwh_mar AS k, therm_mar AS t FROM clean
  UNION ALL
  SELECT building_type, 4 AS month, kwh_apr AS k, therm_apr AS t FROM clean
  UNION ALL
  SELECT building_type, 5 AS month, kwh_may AS k, therm_may AS t FROM clean
  UNION ALL
  SELECT building_type, 6 AS month, kwh_jun AS k, therm_jun AS t FROM clean
  UNION ALL
  SELECT building_type, 7 AS month, kwh_jul AS k, therm_jul AS t FROM clean
  UNION ALL
  SELECT building_type, 8 AS month, kwh_aug AS k, therm_aug AS t FROM clean
  UNION ALL
  SELECT building_type, 9 AS month, kwh_sep AS k, therm_sep AS t FROM clean
  UNION ALL
  SELECT building_type, 10 AS month, kwh_oct AS k, therm_oct AS t FROM clean
  UNION ALL
  SELECT building_type, 11 AS month, kwh_nov AS k, therm_nov AS t FROM clean
  UNION ALL
  SELECT building_type, 12 AS month, kwh_dec AS k, therm_dec AS t FROM clean
)
SELECT building_type, CAST(month AS INTEGER) AS month, CAST(count(k) AS BIGINT) AS kwh_readings, avg(k) AS avg_kwh,
  CAST(count(t) AS BIGINT) AS therms_readings, avg(t) AS avg_therms
FROM monthly GROUP BY building_type, month
