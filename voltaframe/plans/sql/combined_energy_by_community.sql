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
c AS (
  SELECT run_id, file_name, (CASE WHEN list_position(header, 'COMMUNITY AREA NAME') > 0 THEN vals[list_position(header, 'COMMUNITY AREA NAME')] END) AS community,
    CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_position(header, 'avg_kwh') > 0 THEN vals[list_position(header, 'avg_kwh')] END), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace((CASE WHEN list_position(header, 'avg_kwh') > 0 THEN vals[list_position(header, 'avg_kwh')] END), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS kwh,
    CASE WHEN list_contains(header, 'avg_therms') THEN CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_position(header, 'avg_therms') > 0 THEN vals[list_position(header, 'avg_therms')] END), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace((CASE WHEN list_position(header, 'avg_therms') > 0 THEN vals[list_position(header, 'avg_therms')] END), '^\s+|\s+$', '', 'g') AS DOUBLE) END ELSE 0.0 END AS therms
  FROM accepted WHERE (list_contains(header, 'COMMUNITY AREA NAME') AND list_contains(header, 'avg_kwh'))
),
ok AS (
  SELECT * FROM c x WHERE NOT EXISTS (
    SELECT 1 FROM c b WHERE b.run_id = x.run_id AND b.file_name = x.file_name AND (b.kwh IS NULL OR b.therms IS NULL))
)
SELECT run_id, community, sum(kwh + therms) AS combined_energy FROM ok GROUP BY run_id, file_name, community
