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
)
SELECT * FROM scan
