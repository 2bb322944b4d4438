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
typed AS (SELECT * FROM community UNION ALL SELECT * FROM age UNION ALL SELECT * FROM btype), typed_lines AS (
  SELECT result, position, group_key || ',' || CAST(CAST(CAST(kwh AS VARCHAR) AS DECIMAL(38,2)) AS VARCHAR) || ',' || CAST(CAST(CAST(therms AS VARCHAR) AS DECIMAL(38,2)) AS VARCHAR) AS line FROM typed
), split AS (
  SELECT *, (CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN CAST([] AS VARCHAR[]) ELSE regexp_extract_all(regexp_replace(line, ',+$', '') || ',', '((?:"[^"]*"|[^,"]+)*),', 1) END) AS fields
  FROM usage_lines
  WHERE NOT contains(line, 'COMMUNITY AREA NAME,CENSUS BLOCK,BUILDING TYPE')
    AND (length(line) - length(replace(line, '"', ''))) % 2 = 0
),
wide AS (
  SELECT * FROM split WHERE len(fields) >= 67
),
required AS (
  SELECT * FROM wide
  WHERE fields[1] <> '' AND fields[3] <> '' AND fields[17] <> '' AND fields[32] <> '' AND fields[64] <> '' AND fields[67] <> ''
),
parsed AS (
  SELECT line_id, source_file, line_no, fields[1] AS community, fields[3] AS building_type,
    CASE WHEN regexp_full_match(regexp_replace(fields[17], '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(fields[17], '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_replace(fields[17], '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS kwh, CASE WHEN regexp_full_match(regexp_replace(fields[32], '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(fields[32], '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_replace(fields[32], '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS therms,
    CASE WHEN regexp_full_match(regexp_replace(fields[64], '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(fields[64], '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_replace(fields[64], '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS population, CASE WHEN regexp_full_match(regexp_replace(fields[67], '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(fields[67], '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_replace(fields[67], '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS building_age
  FROM required
),
pclean AS (
  SELECT * FROM parsed
  WHERE CASE WHEN kwh IS NULL OR therms IS NULL OR population IS NULL OR building_age IS NULL
        THEN error('positional field does not parse') ELSE true END
),
pcommunity AS (
  SELECT 'community' AS result, community AS group_key,
    CAST(row_number() OVER (ORDER BY community DESC) AS INTEGER) AS position,
    CAST(NULL AS DOUBLE) AS population, avg(kwh) AS kwh, avg(therms) AS therms
  FROM pclean GROUP BY community
),
page AS (
  SELECT 'age_bin' AS result, CAST(age_bin AS VARCHAR) AS group_key,
    CAST(row_number() OVER (ORDER BY age_bin) AS INTEGER) AS position,
    CAST(NULL AS DOUBLE) AS population, avg(kwh) AS kwh, avg(therms) AS therms
  FROM (SELECT CAST(floor(building_age / 10) * 10 AS BIGINT) AS age_bin, kwh, therms FROM pclean WHERE isfinite(building_age)) GROUP BY age_bin
),
pbtype AS (
  SELECT 'building_type' AS result, building_type AS group_key,
    CAST(row_number() OVER (ORDER BY building_type) AS INTEGER) AS position,
    sum(population) AS population, sum(kwh) AS kwh, sum(therms) AS therms
  FROM pclean GROUP BY building_type
),
pos_all AS (SELECT * FROM pcommunity UNION ALL SELECT * FROM page UNION ALL SELECT * FROM pbtype),
flines AS (
  SELECT result, position,
    CASE WHEN result = 'building_type'
      THEN group_key || ',' || CAST(CAST(CAST(population AS VARCHAR) AS DECIMAL(38,2)) AS VARCHAR) || ',' || CAST(CAST(CAST(kwh AS VARCHAR) AS DECIMAL(38,2)) AS VARCHAR) || ',' || CAST(CAST(CAST(therms AS VARCHAR) AS DECIMAL(38,2)) AS VARCHAR)
      ELSE group_key || ',' || CAST(CAST(CAST(kwh AS VARCHAR) AS DECIMAL(38,2)) AS VARCHAR) || ',' || CAST(CAST(CAST(therms AS VARCHAR) AS DECIMAL(38,2)) AS VARCHAR) END AS line
  FROM pos_all
),
static(profile, section, part, line) AS (
  VALUES ('typed', 0, 0, 'Average Energy Usage by Community Area:'), ('typed', 0, 1, 'COMMUNITY AREA NAME,avg_kwh,avg_therms'), ('typed', 0, 3, ''),
         ('typed', 1, 0, 'Energy Usage by Building Age (Binned):'), ('typed', 1, 1, 'age_bin,avg_kwh,avg_therms'), ('typed', 1, 3, ''),
         ('typed', 2, 0, 'Energy Usage by Building Type:'), ('typed', 2, 1, 'BUILDING TYPE,total_kwh,total_therms'),
         ('positional', 0, 0, 'Average Energy Usage by Community Area (RDD):'), ('positional', 0, 1, 'COMMUNITY AREA NAME,avg_kwh,avg_therms'), ('positional', 0, 3, ''),
         ('positional', 1, 0, 'Energy Usage by Building Age (Binned) (RDD):'), ('positional', 1, 1, 'age_bin,avg_kwh,avg_therms'), ('positional', 1, 3, ''),
         ('positional', 2, 0, 'Total Energy Usage by Building Type (RDD):'), ('positional', 2, 1, 'BUILDING TYPE,total_population,total_kwh,total_therms')
),
all_lines AS (
  SELECT profile, section, part, 0 AS position, line FROM static
  UNION ALL SELECT 'typed', CASE result WHEN 'community' THEN 0 WHEN 'age_bin' THEN 1 ELSE 2 END, 2, position, line FROM typed_lines
  UNION ALL SELECT 'positional', CASE result WHEN 'community' THEN 0 WHEN 'age_bin' THEN 1 ELSE 2 END, 2, position, line FROM flines
)
SELECT profile, CAST(row_number() OVER (PARTITION BY profile ORDER BY section, part, position) AS INTEGER) AS line_no, line
FROM all_lines
