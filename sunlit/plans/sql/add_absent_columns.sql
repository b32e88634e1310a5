-- Declared columns missing from each uploaded file's header, with their fill constant.
WITH hdr AS (
  SELECT upload_id, list_transform(string_split(regexp_replace(line, '\r$', ''), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS header
  FROM upload_lines WHERE line_no = 1
),
absent AS (
  SELECT upload_id, unnest(list_filter(['temperature', 'irradiance', 'humidity', 'panel_age', 'maintenance_count', 'soiling_ratio', 'voltage', 'current', 'module_temperature', 'cloud_coverage', 'wind_speed', 'pressure', 'string_id', 'error_code', 'installation_type'], lambda c: NOT list_contains(header, c))) AS column_name FROM hdr
)
SELECT upload_id, column_name, CASE WHEN column_name IN ('temperature', 'irradiance', 'humidity', 'panel_age', 'maintenance_count', 'soiling_ratio', 'voltage', 'current', 'module_temperature', 'cloud_coverage', 'wind_speed', 'pressure') THEN '0' ELSE '' END AS fill_value
FROM absent
