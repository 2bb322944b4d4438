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
)
SELECT line_id, CAST(len(fields) AS INTEGER) AS field_count FROM wide
