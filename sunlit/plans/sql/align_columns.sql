-- Per uploaded file and column: kept, added, absent or dropped.
WITH hdr AS (
  SELECT upload_id, list_transform(string_split(regexp_replace(line, '\r$', ''), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS header
  FROM upload_lines WHERE line_no = 1
)
SELECT DISTINCT upload_id, column_name, CASE WHEN list_contains(['id', 'panel_id', 'temperature', 'irradiance', 'humidity', 'panel_age', 'maintenance_count', 'soiling_ratio', 'voltage', 'current', 'module_temperature', 'cloud_coverage', 'wind_speed', 'pressure', 'string_id', 'error_code', 'installation_type'], column_name) THEN 'kept' ELSE 'dropped' END AS action
FROM (SELECT upload_id, unnest(header) AS column_name FROM hdr)
UNION ALL
SELECT upload_id, column_name, CASE WHEN column_name IN ('id', 'panel_id') THEN 'absent' ELSE 'added' END AS action
FROM (SELECT upload_id, unnest(list_filter(['id', 'panel_id', 'temperature', 'irradiance', 'humidity', 'panel_age', 'maintenance_count', 'soiling_ratio', 'voltage', 'current', 'module_temperature', 'cloud_coverage', 'wind_speed', 'pressure', 'string_id', 'error_code', 'installation_type'], lambda c: NOT list_contains(header, c))) AS column_name FROM hdr)
