WITH measured AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(total_kwh, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(total_kwh, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_replace(total_kwh, '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS kwh, CASE WHEN regexp_full_match(regexp_replace(total_therms, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(total_therms, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_replace(total_therms, '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS therms
  FROM usage_records
),
clean AS (
  SELECT * FROM measured
  WHERE community_area_name IS NOT NULL AND building_type IS NOT NULL
    AND (average_building_age IS NOT NULL AND isfinite(average_building_age)) AND (kwh IS NOT NULL AND isfinite(kwh)) AND (therms IS NOT NULL AND isfinite(therms))
),
community AS (
  SELECT 'community' AS result, community_area_name AS group_key,
    CAST(row_number() OVER (ORDER BY avg(kwh) DESC, community_area_name) AS INTEGER) AS position,
    avg(kwh) AS kwh, avg(therms) AS therms
  FROM clean GROUP BY community_area_name
),
age AS (
  SELECT 'age_bin' AS result, CAST(age_bin AS VARCHAR) AS group_key,
    CAST(row_number() OVER (ORDER BY age_bin) AS INTEGER) AS position, avg(kwh) AS kwh, avg(therms) AS therms
  FROM (SELECT CAST(floor(average_building_age / 10) * 10 AS BIGINT) AS age_bin, kwh, therms FROM clean) GROUP BY age_bin
),
btype AS (
  SELECT 'building_type' AS result, building_type AS group_key,
    CAST(row_number() OVER (ORDER BY sum(kwh) DESC, building_type) AS INTEGER) AS position,
    sum(kwh) AS kwh, sum(therms) AS therms
  FROM clean GROUP BY building_type
),
typed AS (SELECT * FROM community UNION ALL SELECT * FROM age UNION ALL SELECT * FROM btype)
SELECT result, group_key, position, kwh, therms FROM typed
