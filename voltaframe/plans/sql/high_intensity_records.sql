WITH latest AS (SELECT DISTINCT ON (record_id) * FROM usage_records ORDER BY record_id, loaded_at DESC),
measured AS (
  SELECT *, CASE WHEN regexp_full_match(trim(total_kwh, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(total_kwh, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS kwh,
    CASE WHEN regexp_full_match(trim(total_therms, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(total_therms, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS therms
  FROM latest
),
rows AS (
  SELECT record_id, community_area_name, building_type,
    CAST(floor(average_building_age / 10) * 10 AS BIGINT) AS age_bin, kwh / kwh_total_sqft AS kwh_per_sqft
  FROM measured
  WHERE community_area_name IS NOT NULL AND building_type IS NOT NULL AND isfinite(average_building_age)
    AND isfinite(kwh) AND isfinite(therms) AND isfinite(kwh_total_sqft) AND kwh_total_sqft > 0
),
peer_groups AS (
  SELECT building_type, age_bin, count(*) AS peers, list_sort(list(kwh_per_sqft)) AS v FROM rows GROUP BY ALL
),
limits AS (
  SELECT building_type, age_bin, peers, v[(peers + 3) // 4] AS q1, v[(3 * peers + 3) // 4] AS q3 FROM peer_groups
)
SELECT record_id, community_area_name, building_type, age_bin, kwh_per_sqft, peers, q3 + 1.5 * (q3 - q1) AS upper_limit
FROM rows JOIN limits USING (building_type, age_bin)
WHERE kwh_per_sqft > q3 + 1.5 * (q3 - q1)
