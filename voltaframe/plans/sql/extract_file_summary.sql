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
base AS (
  SELECT source_file, count(*) AS lines,
    count(*) FILTER (WHERE contains(line, 'COMMUNITY AREA NAME,CENSUS BLOCK,BUILDING TYPE')) AS header_lines,
    count(*) FILTER (WHERE line = '') AS blank_lines
  FROM usage_lines GROUP BY source_file
),
t AS (SELECT source_file, count(*) AS n FROM clean GROUP BY source_file),
p AS (SELECT source_file, count(*) AS n FROM pclean GROUP BY source_file)
SELECT b.source_file, CAST(b.lines AS BIGINT) AS lines, CAST(b.header_lines AS BIGINT) AS header_lines,
  CAST(b.blank_lines AS BIGINT) AS blank_lines, CAST(coalesce(t.n, 0) AS BIGINT) AS typed_rows,
  CAST(coalesce(p.n, 0) AS BIGINT) AS positional_rows
FROM base b LEFT JOIN t ON b.source_file = t.source_file LEFT JOIN p ON b.source_file = p.source_file
