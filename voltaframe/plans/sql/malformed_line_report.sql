WITH s AS (
  SELECT line_id, source_file, line_no, line,
    contains(line, 'COMMUNITY AREA NAME,CENSUS BLOCK,BUILDING TYPE') AS is_header,
    (length(line) - length(replace(line, '"', ''))) % 2 = 0 AS balanced,
    (CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN CAST([] AS VARCHAR[]) ELSE regexp_extract_all(regexp_replace(line, ',+$', '') || ',', '((?:"[^"]*"|[^,"]+)*),', 1) END) AS fields
  FROM usage_lines
),
r AS (
  SELECT *,
    CASE WHEN is_header THEN 'header'
         WHEN NOT balanced THEN 'unbalanced_quotes'
         WHEN len(fields) < 67 THEN 'too_few_fields'
         WHEN fields[1] = '' OR fields[3] = '' OR fields[17] = '' OR fields[32] = '' OR fields[64] = '' OR fields[67] = '' THEN 'missing_required'
         WHEN (CASE WHEN regexp_full_match(regexp_replace(fields[17], '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(fields[17], '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_replace(fields[17], '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(fields[32], '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(fields[32], '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_replace(fields[32], '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(fields[64], '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(fields[64], '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_replace(fields[64], '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(fields[67], '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(fields[67], '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_replace(fields[67], '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NULL THEN 'not_numeric'
    END AS reason
  FROM s
)
SELECT line_id, source_file, line_no, reason,
  CASE WHEN is_header OR NOT balanced THEN NULL ELSE CAST(len(fields) AS INTEGER) END AS field_count
FROM r WHERE reason IS NOT NULL
