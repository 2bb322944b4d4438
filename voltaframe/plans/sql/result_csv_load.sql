WITH split AS (
  SELECT *, (CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(regexp_replace(line, ',+$', ''), ',') END) AS raw FROM result_lines
),
headers AS (
  SELECT run_id, file_name, list_transform(raw, lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS header, len(raw) AS header_count
  FROM split WHERE line_no = 1
),
rows AS (
  SELECT s.run_id, s.file_name, s.line_no, s.line, len(s.raw) AS field_count, h.header_count, h.header,
    list_transform(s.raw, lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS vals
  FROM split s JOIN headers h ON s.run_id = h.run_id AND s.file_name = h.file_name
  WHERE s.line_no > 1
),
accepted AS (SELECT * FROM rows WHERE field_count = header_count)
SELECT run_id, file_name, line_no, header[i] AS column_name, vals[i] AS value
FROM accepted, range(1, header_count + 1) AS t(i)
