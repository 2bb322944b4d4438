WITH versions AS (
  SELECT record_id, count(DISTINCT loaded_at) AS versions, max(loaded_at) AS latest
  FROM usage_records GROUP BY record_id
),
latest AS (
  SELECT DISTINCT ON (u.record_id) u.*, v.versions
  FROM usage_records u JOIN versions v ON u.record_id = v.record_id AND u.loaded_at = v.latest
  ORDER BY u.record_id
)
SELECT record_id, loaded_at, CAST(versions AS BIGINT) AS versions, community_area_name, building_type,
  total_kwh, total_therms, total_population, average_building_age
FROM latest
