WITH latest AS (SELECT DISTINCT ON (record_id) * FROM usage_records ORDER BY record_id, loaded_at DESC),
sides AS (
  SELECT record_id, 'kwh' AS measure, CASE WHEN regexp_full_match(trim(total_kwh, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(total_kwh, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS stated_total,
    kwh_jan + kwh_feb + kwh_mar + kwh_apr + kwh_may + kwh_jun + kwh_jul + kwh_aug + kwh_sep + kwh_oct + kwh_nov + kwh_dec AS months_total
  FROM latest
  UNION ALL
  SELECT record_id, 'therms', CASE WHEN regexp_full_match(trim(total_therms, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(total_therms, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END,
    therm_jan + therm_feb + therm_mar + therm_apr + therm_may + therm_jun + therm_jul + therm_aug + therm_sep + therm_oct + therm_nov + therm_dec
  FROM latest
)
SELECT *, stated_total - months_total AS difference FROM sides
WHERE isfinite(stated_total) AND isfinite(months_total) AND abs(stated_total - months_total) > 0.5
