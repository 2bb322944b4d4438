SELECT record_id, loaded_at, total_kwh, CASE WHEN regexp_full_match(regexp_replace(total_kwh, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(total_kwh, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_replace(total_kwh, '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS kwh, total_therms, CASE WHEN regexp_full_match(regexp_replace(total_therms, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(total_therms, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_replace(total_therms, '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS therms
FROM usage_records
