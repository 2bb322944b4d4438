WITH measured AS (
  SELECT *,
    CASE WHEN regexp_full_match(regexp_replace(total_kwh, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(total_kwh, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_replace(total_kwh, '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS kwh,
    CASE WHEN regexp_full_match(regexp_replace(total_therms, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(total_therms, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_replace(total_therms, '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS therms
  FROM usage_records
),
clean AS (
  SELECT * FROM measured
  WHERE community_area_name IS NOT NULL AND building_type IS NOT NULL
    AND (average_building_age IS NOT NULL AND isfinite(average_building_age))
    AND (kwh IS NOT NULL AND NOT isnan(kwh)) AND (therms IS NOT NULL AND NOT isnan(therms))
),
grouped AS (
  SELECT community_area_name, CAST(count(*) AS BIGINT) AS rows, sum(total_population) AS population,
    sum(kwh) AS kwh, sum(therms) AS therms
  FROM clean WHERE total_population IS NOT NULL GROUP BY community_area_name
)
SELECT community_area_name, rows, population,
  CASE WHEN population > 0 THEN kwh / population END AS kwh_per_capita,
  CASE WHEN population > 0 THEN therms / population END AS therms_per_capita,
  CAST(row_number() OVER (ORDER BY CASE WHEN population > 0 THEN kwh / population END DESC NULLS LAST, community_area_name) AS INTEGER) AS position
FROM grouped
