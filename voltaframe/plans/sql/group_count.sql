WITH measured AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(total_kwh, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(total_kwh, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_replace(total_kwh, '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS kwh, CASE WHEN regexp_full_match(regexp_replace(total_therms, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(total_therms, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_replace(total_therms, '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS therms
  FROM usage_records
),
clean AS (
  SELECT * FROM measured
  WHERE community_area_name IS NOT NULL AND building_type IS NOT NULL
    AND (average_building_age IS NOT NULL AND isfinite(average_building_age)) AND (kwh IS NOT NULL AND isfinite(kwh)) AND (therms IS NOT NULL AND isfinite(therms))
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
)
SELECT 'typed' AS profile, 'community' AS result, CAST(count(DISTINCT community_area_name) AS BIGINT) AS groups FROM clean
UNION ALL SELECT 'typed', 'age_bin', CAST(count(DISTINCT CAST(floor(average_building_age / 10) * 10 AS BIGINT)) AS BIGINT) FROM clean
UNION ALL SELECT 'typed', 'building_type', CAST(count(DISTINCT building_type) AS BIGINT) FROM clean
UNION ALL SELECT 'positional', 'community', CAST(count(DISTINCT community) AS BIGINT) FROM pclean
UNION ALL SELECT 'positional', 'age_bin', CAST(count(DISTINCT CASE WHEN isfinite(building_age) THEN CAST(floor(building_age / 10) * 10 AS BIGINT) END) AS BIGINT) FROM pclean
UNION ALL SELECT 'positional', 'building_type', CAST(count(DISTINCT building_type) AS BIGINT) FROM pclean
