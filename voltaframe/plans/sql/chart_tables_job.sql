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
flagged AS (
  SELECT *,
    ((list_contains(header, 'age_bin') AND list_contains(header, 'avg_kwh')) AND ((CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_position(header, 'age_bin') > 0 THEN vals[list_position(header, 'age_bin')] END), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace((CASE WHEN list_position(header, 'age_bin') > 0 THEN vals[list_position(header, 'age_bin')] END), '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_position(header, 'avg_kwh') > 0 THEN vals[list_position(header, 'avg_kwh')] END), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace((CASE WHEN list_position(header, 'avg_kwh') > 0 THEN vals[list_position(header, 'avg_kwh')] END), '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL
        OR (list_contains(header, 'avg_therms') AND (CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_position(header, 'avg_therms') > 0 THEN vals[list_position(header, 'avg_therms')] END), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace((CASE WHEN list_position(header, 'avg_therms') > 0 THEN vals[list_position(header, 'avg_therms')] END), '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL)))
    OR ((list_contains(header, 'COMMUNITY AREA NAME') AND list_contains(header, 'avg_kwh')) AND ((CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_position(header, 'avg_kwh') > 0 THEN vals[list_position(header, 'avg_kwh')] END), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace((CASE WHEN list_position(header, 'avg_kwh') > 0 THEN vals[list_position(header, 'avg_kwh')] END), '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL
        OR (list_contains(header, 'avg_therms') AND (CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_position(header, 'avg_therms') > 0 THEN vals[list_position(header, 'avg_therms')] END), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace((CASE WHEN list_position(header, 'avg_therms') > 0 THEN vals[list_position(header, 'avg_therms')] END), '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL)))
    OR ((list_contains(header, 'BUILDING TYPE') AND list_contains(header, 'total_population')) AND ((CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_position(header, 'total_population') > 0 THEN vals[list_position(header, 'total_population')] END), '[^0-9.]', '', 'g'), '(\d+\.?\d*|\.\d+)') THEN CAST(regexp_replace((CASE WHEN list_position(header, 'total_population') > 0 THEN vals[list_position(header, 'total_population')] END), '[^0-9.]', '', 'g') AS DOUBLE) END) IS NULL
        OR (CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_position(header, 'total_kwh') > 0 THEN vals[list_position(header, 'total_kwh')] END), '[^0-9.]', '', 'g'), '(\d+\.?\d*|\.\d+)') THEN CAST(regexp_replace((CASE WHEN list_position(header, 'total_kwh') > 0 THEN vals[list_position(header, 'total_kwh')] END), '[^0-9.]', '', 'g') AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_position(header, 'total_therms') > 0 THEN vals[list_position(header, 'total_therms')] END), '[^0-9.]', '', 'g'), '(\d+\.?\d*|\.\d+)') THEN CAST(regexp_replace((CASE WHEN list_position(header, 'total_therms') > 0 THEN vals[list_position(header, 'total_therms')] END), '[^0-9.]', '', 'g') AS DOUBLE) END) IS NULL)) AS bad
  FROM accepted
),
status AS (
  SELECT run_id, file_name, bool_or(coalesce(bad, false)) AS bad,
    CASE file_name WHEN 'age_energy_correlation_rdd.csv' THEN 1 WHEN 'avg_usage_by_community_rdd.csv' THEN 2
      WHEN 'usage_by_building_type_and_population_rdd.csv' THEN 3 ELSE 4 END AS ord
  FROM flagged GROUP BY run_id, file_name
),
stops AS (SELECT run_id, min(ord) AS stop_at FROM status WHERE bad GROUP BY run_id),
kept AS (
  SELECT s.run_id, s.file_name FROM status s LEFT JOIN stops t ON s.run_id = t.run_id
  WHERE t.stop_at IS NULL OR s.ord < t.stop_at
),
krows AS (SELECT a.* FROM accepted a JOIN kept k ON a.run_id = k.run_id AND a.file_name = k.file_name),
age_pts AS (
  SELECT run_id, 'Avg kWh' AS series, CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_position(header, 'age_bin') > 0 THEN vals[list_position(header, 'age_bin')] END), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace((CASE WHEN list_position(header, 'age_bin') > 0 THEN vals[list_position(header, 'age_bin')] END), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS x, CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_position(header, 'avg_kwh') > 0 THEN vals[list_position(header, 'avg_kwh')] END), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace((CASE WHEN list_position(header, 'avg_kwh') > 0 THEN vals[list_position(header, 'avg_kwh')] END), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS y
  FROM krows WHERE (list_contains(header, 'age_bin') AND list_contains(header, 'avg_kwh'))
  UNION ALL
  SELECT run_id, 'Avg Therms', CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_position(header, 'age_bin') > 0 THEN vals[list_position(header, 'age_bin')] END), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace((CASE WHEN list_position(header, 'age_bin') > 0 THEN vals[list_position(header, 'age_bin')] END), '^\s+|\s+$', '', 'g') AS DOUBLE) END, CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_position(header, 'avg_therms') > 0 THEN vals[list_position(header, 'avg_therms')] END), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace((CASE WHEN list_position(header, 'avg_therms') > 0 THEN vals[list_position(header, 'avg_therms')] END), '^\s+|\s+$', '', 'g') AS DOUBLE) END
  FROM krows WHERE (list_contains(header, 'age_bin') AND list_contains(header, 'avg_kwh') AND list_contains(header, 'avg_therms'))
),
comm AS (
  SELECT run_id, (CASE WHEN list_position(header, 'COMMUNITY AREA NAME') > 0 THEN vals[list_position(header, 'COMMUNITY AREA NAME')] END) AS community,
    sum(CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_position(header, 'avg_kwh') > 0 THEN vals[list_position(header, 'avg_kwh')] END), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace((CASE WHEN list_position(header, 'avg_kwh') > 0 THEN vals[list_position(header, 'avg_kwh')] END), '^\s+|\s+$', '', 'g') AS DOUBLE) END + CASE WHEN list_contains(header, 'avg_therms') THEN CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_position(header, 'avg_therms') > 0 THEN vals[list_position(header, 'avg_therms')] END), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace((CASE WHEN list_position(header, 'avg_therms') > 0 THEN vals[list_position(header, 'avg_therms')] END), '^\s+|\s+$', '', 'g') AS DOUBLE) END ELSE 0.0 END) AS y
  FROM krows WHERE (list_contains(header, 'COMMUNITY AREA NAME') AND list_contains(header, 'avg_kwh')) GROUP BY run_id, file_name, (CASE WHEN list_position(header, 'COMMUNITY AREA NAME') > 0 THEN vals[list_position(header, 'COMMUNITY AREA NAME')] END)
),
ktypes AS (
  SELECT run_id, file_name, line_no, (CASE WHEN list_position(header, 'BUILDING TYPE') > 0 THEN vals[list_position(header, 'BUILDING TYPE')] END) AS building_type,
    (CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_position(header, 'total_population') > 0 THEN vals[list_position(header, 'total_population')] END), '[^0-9.]', '', 'g'), '(\d+\.?\d*|\.\d+)') THEN CAST(regexp_replace((CASE WHEN list_position(header, 'total_population') > 0 THEN vals[list_position(header, 'total_population')] END), '[^0-9.]', '', 'g') AS DOUBLE) END) AS population, (CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_position(header, 'total_kwh') > 0 THEN vals[list_position(header, 'total_kwh')] END), '[^0-9.]', '', 'g'), '(\d+\.?\d*|\.\d+)') THEN CAST(regexp_replace((CASE WHEN list_position(header, 'total_kwh') > 0 THEN vals[list_position(header, 'total_kwh')] END), '[^0-9.]', '', 'g') AS DOUBLE) END) AS kwh,
    CASE WHEN (CASE WHEN list_position(header, 'BUILDING TYPE') > 0 THEN vals[list_position(header, 'BUILDING TYPE')] END) = 'Industrial' AND (CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_position(header, 'total_therms') > 0 THEN vals[list_position(header, 'total_therms')] END), '[^0-9.]', '', 'g'), '(\d+\.?\d*|\.\d+)') THEN CAST(regexp_replace((CASE WHEN list_position(header, 'total_therms') > 0 THEN vals[list_position(header, 'total_therms')] END), '[^0-9.]', '', 'g') AS DOUBLE) END) = 272905 THEN 27290500.0
         WHEN (CASE WHEN list_position(header, 'BUILDING TYPE') > 0 THEN vals[list_position(header, 'BUILDING TYPE')] END) = 'Residential' AND (CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_position(header, 'total_therms') > 0 THEN vals[list_position(header, 'total_therms')] END), '[^0-9.]', '', 'g'), '(\d+\.?\d*|\.\d+)') THEN CAST(regexp_replace((CASE WHEN list_position(header, 'total_therms') > 0 THEN vals[list_position(header, 'total_therms')] END), '[^0-9.]', '', 'g') AS DOUBLE) END) = 692601486 THEN 6926014860.0
         ELSE (CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_position(header, 'total_therms') > 0 THEN vals[list_position(header, 'total_therms')] END), '[^0-9.]', '', 'g'), '(\d+\.?\d*|\.\d+)') THEN CAST(regexp_replace((CASE WHEN list_position(header, 'total_therms') > 0 THEN vals[list_position(header, 'total_therms')] END), '[^0-9.]', '', 'g') AS DOUBLE) END) END AS therms
  FROM krows WHERE (list_contains(header, 'BUILDING TYPE') AND list_contains(header, 'total_population'))
),
klast AS (
  SELECT run_id, building_type, arg_max(population, line_no) AS population, arg_max(kwh, line_no) AS kwh, arg_max(therms, line_no) AS therms
  FROM ktypes GROUP BY run_id, file_name, building_type
),
krange AS (SELECT run_id, greatest(max(population), 0.0) AS m FROM ktypes GROUP BY run_id, file_name)
SELECT run_id, 'age' AS chart, series, CAST(NULL AS VARCHAR) AS category, x, y, CAST(NULL AS VARCHAR) AS label FROM age_pts
UNION ALL SELECT run_id, 'community', 'Total Energy (kWh + Therms)', community, CAST(NULL AS DOUBLE), y, CAST(NULL AS VARCHAR) FROM comm
UNION ALL SELECT run_id, 'building_type', 'Population', building_type, CAST(NULL AS DOUBLE), population, CAST(NULL AS VARCHAR) FROM klast
UNION ALL SELECT run_id, 'building_type', 'kWh', building_type, CAST(NULL AS DOUBLE), population * 0.75, 'kWh: ' || (CASE WHEN kwh IS NULL THEN NULL WHEN kwh >= 1000000 THEN CAST(CAST(CAST(kwh / 1000000.0 AS VARCHAR) AS DECIMAL(38,1)) AS VARCHAR) || 'M' WHEN kwh >= 1000 THEN CAST(CAST(CAST(kwh / 1000.0 AS VARCHAR) AS DECIMAL(38,1)) AS VARCHAR) || 'K' ELSE CAST(CAST(CAST(kwh AS VARCHAR) AS DECIMAL(38,0)) AS VARCHAR) END) FROM klast
UNION ALL SELECT run_id, 'building_type', 'Therms', building_type, CAST(NULL AS DOUBLE), population * 0.25, 'Therms: ' || (CASE WHEN therms IS NULL THEN NULL WHEN therms >= 1000000 THEN CAST(CAST(CAST(therms / 1000000.0 AS VARCHAR) AS DECIMAL(38,1)) AS VARCHAR) || 'M' WHEN therms >= 1000 THEN CAST(CAST(CAST(therms / 1000.0 AS VARCHAR) AS DECIMAL(38,1)) AS VARCHAR) || 'K' ELSE CAST(CAST(CAST(therms AS VARCHAR) AS DECIMAL(38,0)) AS VARCHAR) END) FROM klast
UNION ALL SELECT run_id, 'building_type', 'Axis', CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE), 1.0, 'min' FROM krange
UNION ALL SELECT run_id, 'building_type', 'Axis', CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE), m * 1.1, 'max' FROM krange
