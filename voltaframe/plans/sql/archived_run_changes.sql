WITH cells AS (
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
),
read AS (
  SELECT run_id, file_name, line_no,
    max(value) FILTER (column_name = 'COMMUNITY AREA NAME') AS community,
    max(value) FILTER (column_name = 'avg_kwh') AS kwh_text,
    max(value) FILTER (column_name = 'avg_therms') AS therms_text,
    bool_or(column_name = 'avg_kwh') AND bool_or(column_name = 'COMMUNITY AREA NAME') AS used
  FROM cells GROUP BY ALL
),
means AS (
  SELECT DISTINCT ON (run_id, community) run_id, community,
    CASE WHEN regexp_full_match(trim(kwh_text, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(kwh_text, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS avg_kwh,
    CASE WHEN regexp_full_match(trim(therms_text, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(therms_text, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS avg_therms
  FROM read WHERE used ORDER BY run_id, community, line_no DESC
),
runs AS (SELECT run_id, max(written_at) AS written_at FROM result_lines GROUP BY run_id)
SELECT run_id, community, avg_kwh, avg_therms, lag(run_id) OVER w AS previous_run_id,
  avg_kwh - lag(avg_kwh) OVER w AS kwh_change, avg_therms - lag(avg_therms) OVER w AS therms_change
FROM means JOIN runs USING (run_id)
WINDOW w AS (PARTITION BY community ORDER BY written_at, run_id)
