WITH split AS (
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
clean AS (
  SELECT * FROM parsed
  WHERE CASE WHEN kwh IS NULL OR therms IS NULL OR population IS NULL OR building_age IS NULL
        THEN error('positional field does not parse') ELSE true END
),
community AS (
  SELECT 'community' AS result, community AS group_key,
    CAST(row_number() OVER (ORDER BY community DESC) AS INTEGER) AS position,
    CAST(NULL AS DOUBLE) AS population, avg(kwh) AS kwh, avg(therms) AS therms
  FROM clean GROUP BY community
),
age AS (
  SELECT 'age_bin' AS result, CAST(age_bin AS VARCHAR) AS group_key,
    CAST(row_number() OVER (ORDER BY age_bin) AS INTEGER) AS position,
    CAST(NULL AS DOUBLE) AS population, avg(kwh) AS kwh, avg(therms) AS therms
  FROM (SELECT CAST(floor(building_age / 10) * 10 AS BIGINT) AS age_bin, kwh, therms FROM clean WHERE isfinite(building_age)) GROUP BY age_bin
),
btype AS (
  SELECT 'building_type' AS result, building_type AS group_key,
    CAST(row_number() OVER (ORDER BY building_type) AS INTEGER) AS position,
    sum(population) AS population, sum(kwh) AS kwh, sum(therms) AS therms
  FROM clean GROUP BY building_type
),
pos_all AS (SELECT * FROM community UNION ALL SELECT * FROM age UNION ALL SELECT * FROM btype)
SELECT result, position,
  CASE WHEN result = 'building_type'
    THEN group_key || ',' || CAST(CAST(CAST(population AS VARCHAR) AS DECIMAL(38,2)) AS VARCHAR) || ',' || CAST(CAST(CAST(kwh AS VARCHAR) AS DECIMAL(38,2)) AS VARCHAR) || ',' || CAST(CAST(CAST(therms AS VARCHAR) AS DECIMAL(38,2)) AS VARCHAR)
    ELSE group_key || ',' || CAST(CAST(CAST(kwh AS VARCHAR) AS DECIMAL(38,2)) AS VARCHAR) || ',' || CAST(CAST(CAST(therms AS VARCHAR) AS DECIMAL(38,2)) AS VARCHAR) END AS line
FROM pos_all
