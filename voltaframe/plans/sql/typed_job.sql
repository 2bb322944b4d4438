WITH csvparsed AS (
  SELECT source_file, line_no, list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
      lambda f: CASE WHEN f = '' OR f = '""' THEN NULL
                     WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"' THEN replace(f[2:-2], '""', '"')
                     ELSE f END) AS f
  FROM usage_lines
  WHERE line_no > 1 AND regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
),
scan AS (
  SELECT source_file, line_no, f[1] AS community_area_name,
    CASE WHEN regexp_full_match(regexp_replace(f[2], '^\s+|\s+$', '', 'g'), '[+-]?\d{1,18}') THEN CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS BIGINT)
         WHEN (CASE WHEN regexp_full_match(regexp_replace(f[2], '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor(CASE WHEN regexp_full_match(regexp_replace(f[2], '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END) THEN CAST(CASE WHEN regexp_full_match(regexp_replace(f[2], '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS BIGINT) END AS census_block,
    f[3] AS building_type, CASE WHEN regexp_full_match(regexp_replace(f[17], '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(f[17], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_kwh, CASE WHEN regexp_full_match(regexp_replace(f[32], '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(f[32], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_therms,
    CASE WHEN regexp_full_match(regexp_replace(f[64], '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(f[64], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_population, CASE WHEN regexp_full_match(regexp_replace(f[67], '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(f[67], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS average_building_age
  FROM csvparsed
),
clean AS (
  SELECT *, total_kwh AS kwh, total_therms AS therms FROM scan
  WHERE community_area_name IS NOT NULL AND building_type IS NOT NULL
    AND (average_building_age IS NOT NULL AND isfinite(average_building_age)) AND (total_kwh IS NOT NULL AND isfinite(total_kwh)) AND (total_therms IS NOT NULL AND isfinite(total_therms))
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
