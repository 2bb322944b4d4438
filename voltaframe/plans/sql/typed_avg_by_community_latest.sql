WITH versions AS (
  SELECT record_id, count(DISTINCT loaded_at) AS versions, max(loaded_at) AS latest
  FROM usage_records GROUP BY record_id
),
latest AS (
  SELECT DISTINCT ON (u.record_id) u.*, v.versions
  FROM usage_records u JOIN versions v ON u.record_id = v.record_id AND u.loaded_at = v.latest
  ORDER BY u.record_id
),
measured AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(total_kwh, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(total_kwh, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_replace(total_kwh, '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS kwh, CASE WHEN regexp_full_match(regexp_replace(total_therms, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(total_therms, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_replace(total_therms, '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS therms FROM latest),
clean AS (
  SELECT * FROM measured
  WHERE community_area_name IS NOT NULL AND building_type IS NOT NULL
    AND (average_building_age IS NOT NULL AND isfinite(average_building_age)) AND (kwh IS NOT NULL AND NOT isnan(kwh)) AND (therms IS NOT NULL AND NOT isnan(therms))
)
SELECT community_area_name, CAST(count(*) AS BIGINT) AS rows, avg(kwh) AS avg_kwh, avg(therms) AS avg_therms,
  CAST(row_number() OVER (ORDER BY avg(kwh) DESC, community_area_name ASC) AS INTEGER) AS position
FROM clean GROUP BY community_area_name
