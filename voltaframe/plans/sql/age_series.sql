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
accepted AS (SELECT * FROM rows WHERE field_count = header_count),
a AS (
  SELECT run_id, file_name, line_no, list_contains(header, 'avg_therms') AS has_therms,
    CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_position(header, 'age_bin') > 0 THEN vals[list_position(header, 'age_bin')] END), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace((CASE WHEN list_position(header, 'age_bin') > 0 THEN vals[list_position(header, 'age_bin')] END), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS x, CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_position(header, 'avg_kwh') > 0 THEN vals[list_position(header, 'avg_kwh')] END), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace((CASE WHEN list_position(header, 'avg_kwh') > 0 THEN vals[list_position(header, 'avg_kwh')] END), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS kwh,
    CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_position(header, 'avg_therms') > 0 THEN vals[list_position(header, 'avg_therms')] END), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace((CASE WHEN list_position(header, 'avg_therms') > 0 THEN vals[list_position(header, 'avg_therms')] END), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS therms
  FROM accepted WHERE (list_contains(header, 'age_bin') AND list_contains(header, 'avg_kwh'))
),
ok AS (
  SELECT * FROM a y WHERE NOT EXISTS (
    SELECT 1 FROM a b WHERE b.run_id = y.run_id AND b.file_name = y.file_name
      AND (b.x IS NULL OR b.kwh IS NULL OR (b.has_therms AND b.therms IS NULL)))
)
SELECT run_id, line_no, 'Avg kWh' AS series, x, kwh AS y FROM ok
UNION ALL
SELECT run_id, line_no, 'Avg Therms', x, therms FROM ok WHERE has_therms
