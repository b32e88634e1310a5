-- Per uploaded file: data lines, id presence, missing/extra columns, null and unparsable cells.
WITH txt AS (
  SELECT upload_id, line_no, regexp_replace(line, '\r$', '') AS text FROM upload_lines
),
hdr2 AS (
  SELECT upload_id, list_transform(string_split(text, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS header
  FROM txt WHERE line_no = 1
),
dl AS (
  SELECT t.upload_id, t.line_no, h.header,
    list_transform(regexp_extract_all(t.text, '("(?:[^"]|"")*"|[^,]*)(?:,|$)', 1), lambda f: CASE WHEN f LIKE '"%' THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS fields
  FROM txt t JOIN hdr2 h USING (upload_id) WHERE t.line_no > 1 AND t.text <> ''
),
per AS (
  SELECT upload_id, count(*) AS data_lines, sum(CAST(list_contains(header, 'temperature') AND (CASE WHEN CASE WHEN list_position(header, 'temperature') > 0 THEN fields[list_position(header, 'temperature')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'temperature') > 0 THEN fields[list_position(header, 'temperature')] END END) IS NULL AS INTEGER) + CAST(list_contains(header, 'irradiance') AND (CASE WHEN CASE WHEN list_position(header, 'irradiance') > 0 THEN fields[list_position(header, 'irradiance')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'irradiance') > 0 THEN fields[list_position(header, 'irradiance')] END END) IS NULL AS INTEGER) + CAST(list_contains(header, 'humidity') AND (CASE WHEN CASE WHEN list_position(header, 'humidity') > 0 THEN fields[list_position(header, 'humidity')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'humidity') > 0 THEN fields[list_position(header, 'humidity')] END END) IS NULL AS INTEGER) + CAST(list_contains(header, 'panel_age') AND (CASE WHEN CASE WHEN list_position(header, 'panel_age') > 0 THEN fields[list_position(header, 'panel_age')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'panel_age') > 0 THEN fields[list_position(header, 'panel_age')] END END) IS NULL AS INTEGER) + CAST(list_contains(header, 'maintenance_count') AND (CASE WHEN CASE WHEN list_position(header, 'maintenance_count') > 0 THEN fields[list_position(header, 'maintenance_count')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'maintenance_count') > 0 THEN fields[list_position(header, 'maintenance_count')] END END) IS NULL AS INTEGER) + CAST(list_contains(header, 'soiling_ratio') AND (CASE WHEN CASE WHEN list_position(header, 'soiling_ratio') > 0 THEN fields[list_position(header, 'soiling_ratio')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'soiling_ratio') > 0 THEN fields[list_position(header, 'soiling_ratio')] END END) IS NULL AS INTEGER) + CAST(list_contains(header, 'voltage') AND (CASE WHEN CASE WHEN list_position(header, 'voltage') > 0 THEN fields[list_position(header, 'voltage')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'voltage') > 0 THEN fields[list_position(header, 'voltage')] END END) IS NULL AS INTEGER) + CAST(list_contains(header, 'current') AND (CASE WHEN CASE WHEN list_position(header, 'current') > 0 THEN fields[list_position(header, 'current')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'current') > 0 THEN fields[list_position(header, 'current')] END END) IS NULL AS INTEGER) + CAST(list_contains(header, 'module_temperature') AND (CASE WHEN CASE WHEN list_position(header, 'module_temperature') > 0 THEN fields[list_position(header, 'module_temperature')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'module_temperature') > 0 THEN fields[list_position(header, 'module_temperature')] END END) IS NULL AS INTEGER) + CAST(list_contains(header, 'cloud_coverage') AND (CASE WHEN CASE WHEN list_position(header, 'cloud_coverage') > 0 THEN fields[list_position(header, 'cloud_coverage')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'cloud_coverage') > 0 THEN fields[list_position(header, 'cloud_coverage')] END END) IS NULL AS INTEGER) + CAST(list_contains(header, 'wind_speed') AND (CASE WHEN CASE WHEN list_position(header, 'wind_speed') > 0 THEN fields[list_position(header, 'wind_speed')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'wind_speed') > 0 THEN fields[list_position(header, 'wind_speed')] END END) IS NULL AS INTEGER) + CAST(list_contains(header, 'pressure') AND (CASE WHEN CASE WHEN list_position(header, 'pressure') > 0 THEN fields[list_position(header, 'pressure')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'pressure') > 0 THEN fields[list_position(header, 'pressure')] END END) IS NULL AS INTEGER) + CAST(list_contains(header, 'string_id') AND (CASE WHEN CASE WHEN list_position(header, 'string_id') > 0 THEN fields[list_position(header, 'string_id')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'string_id') > 0 THEN fields[list_position(header, 'string_id')] END END) IS NULL AS INTEGER) + CAST(list_contains(header, 'error_code') AND (CASE WHEN CASE WHEN list_position(header, 'error_code') > 0 THEN fields[list_position(header, 'error_code')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'error_code') > 0 THEN fields[list_position(header, 'error_code')] END END) IS NULL AS INTEGER) + CAST(list_contains(header, 'installation_type') AND (CASE WHEN CASE WHEN list_position(header, 'installation_type') > 0 THEN fields[list_position(header, 'installation_type')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'installation_type') > 0 THEN fields[list_position(header, 'installation_type')] END END) IS NULL AS INTEGER)) AS null_cells,
    sum(CAST((CASE WHEN CASE WHEN list_position(header, 'temperature') > 0 THEN fields[list_position(header, 'temperature')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'temperature') > 0 THEN fields[list_position(header, 'temperature')] END END) IS NOT NULL AND CASE WHEN regexp_matches(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'temperature') > 0 THEN fields[list_position(header, 'temperature')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'temperature') > 0 THEN fields[list_position(header, 'temperature')] END END), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'temperature') > 0 THEN fields[list_position(header, 'temperature')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'temperature') > 0 THEN fields[list_position(header, 'temperature')] END END), '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NULL AS INTEGER) + CAST((CASE WHEN CASE WHEN list_position(header, 'irradiance') > 0 THEN fields[list_position(header, 'irradiance')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'irradiance') > 0 THEN fields[list_position(header, 'irradiance')] END END) IS NOT NULL AND CASE WHEN regexp_matches(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'irradiance') > 0 THEN fields[list_position(header, 'irradiance')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'irradiance') > 0 THEN fields[list_position(header, 'irradiance')] END END), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'irradiance') > 0 THEN fields[list_position(header, 'irradiance')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'irradiance') > 0 THEN fields[list_position(header, 'irradiance')] END END), '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NULL AS INTEGER) + CAST((CASE WHEN CASE WHEN list_position(header, 'humidity') > 0 THEN fields[list_position(header, 'humidity')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'humidity') > 0 THEN fields[list_position(header, 'humidity')] END END) IS NOT NULL AND CASE WHEN regexp_matches(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'humidity') > 0 THEN fields[list_position(header, 'humidity')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'humidity') > 0 THEN fields[list_position(header, 'humidity')] END END), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'humidity') > 0 THEN fields[list_position(header, 'humidity')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'humidity') > 0 THEN fields[list_position(header, 'humidity')] END END), '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NULL AS INTEGER) + CAST((CASE WHEN CASE WHEN list_position(header, 'panel_age') > 0 THEN fields[list_position(header, 'panel_age')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'panel_age') > 0 THEN fields[list_position(header, 'panel_age')] END END) IS NOT NULL AND CASE WHEN regexp_matches(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'panel_age') > 0 THEN fields[list_position(header, 'panel_age')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'panel_age') > 0 THEN fields[list_position(header, 'panel_age')] END END), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'panel_age') > 0 THEN fields[list_position(header, 'panel_age')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'panel_age') > 0 THEN fields[list_position(header, 'panel_age')] END END), '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NULL AS INTEGER) + CAST((CASE WHEN CASE WHEN list_position(header, 'maintenance_count') > 0 THEN fields[list_position(header, 'maintenance_count')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'maintenance_count') > 0 THEN fields[list_position(header, 'maintenance_count')] END END) IS NOT NULL AND CASE WHEN regexp_matches(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'maintenance_count') > 0 THEN fields[list_position(header, 'maintenance_count')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'maintenance_count') > 0 THEN fields[list_position(header, 'maintenance_count')] END END), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'maintenance_count') > 0 THEN fields[list_position(header, 'maintenance_count')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'maintenance_count') > 0 THEN fields[list_position(header, 'maintenance_count')] END END), '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NULL AS INTEGER) + CAST((CASE WHEN CASE WHEN list_position(header, 'soiling_ratio') > 0 THEN fields[list_position(header, 'soiling_ratio')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'soiling_ratio') > 0 THEN fields[list_position(header, 'soiling_ratio')] END END) IS NOT NULL AND CASE WHEN regexp_matches(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'soiling_ratio') > 0 THEN fields[list_position(header, 'soiling_ratio')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'soiling_ratio') > 0 THEN fields[list_position(header, 'soiling_ratio')] END END), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'soiling_ratio') > 0 THEN fields[list_position(header, 'soiling_ratio')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'soiling_ratio') > 0 THEN fields[list_position(header, 'soiling_ratio')] END END), '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NULL AS INTEGER) + CAST((CASE WHEN CASE WHEN list_position(header, 'voltage') > 0 THEN fields[list_position(header, 'voltage')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'voltage') > 0 THEN fields[list_position(header, 'voltage')] END END) IS NOT NULL AND CASE WHEN regexp_matches(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'voltage') > 0 THEN fields[list_position(header, 'voltage')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'voltage') > 0 THEN fields[list_position(header, 'voltage')] END END), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'voltage') > 0 THEN fields[list_position(header, 'voltage')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'voltage') > 0 THEN fields[list_position(header, 'voltage')] END END), '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NULL AS INTEGER) + CAST((CASE WHEN CASE WHEN list_position(header, 'current') > 0 THEN fields[list_position(header, 'current')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'current') > 0 THEN fields[list_position(header, 'current')] END END) IS NOT NULL AND CASE WHEN regexp_matches(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'current') > 0 THEN fields[list_position(header, 'current')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'current') > 0 THEN fields[list_position(header, 'current')] END END), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'current') > 0 THEN fields[list_position(header, 'current')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'current') > 0 THEN fields[list_position(header, 'current')] END END), '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NULL AS INTEGER) + CAST((CASE WHEN CASE WHEN list_position(header, 'module_temperature') > 0 THEN fields[list_position(header, 'module_temperature')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'module_temperature') > 0 THEN fields[list_position(header, 'module_temperature')] END END) IS NOT NULL AND CASE WHEN regexp_matches(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'module_temperature') > 0 THEN fields[list_position(header, 'module_temperature')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'module_temperature') > 0 THEN fields[list_position(header, 'module_temperature')] END END), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'module_temperature') > 0 THEN fields[list_position(header, 'module_temperature')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'module_temperature') > 0 THEN fields[list_position(header, 'module_temperature')] END END), '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NULL AS INTEGER) + CAST((CASE WHEN CASE WHEN list_position(header, 'cloud_coverage') > 0 THEN fields[list_position(header, 'cloud_coverage')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'cloud_coverage') > 0 THEN fields[list_position(header, 'cloud_coverage')] END END) IS NOT NULL AND CASE WHEN regexp_matches(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'cloud_coverage') > 0 THEN fields[list_position(header, 'cloud_coverage')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'cloud_coverage') > 0 THEN fields[list_position(header, 'cloud_coverage')] END END), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'cloud_coverage') > 0 THEN fields[list_position(header, 'cloud_coverage')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'cloud_coverage') > 0 THEN fields[list_position(header, 'cloud_coverage')] END END), '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NULL AS INTEGER) + CAST((CASE WHEN CASE WHEN list_position(header, 'wind_speed') > 0 THEN fields[list_position(header, 'wind_speed')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'wind_speed') > 0 THEN fields[list_position(header, 'wind_speed')] END END) IS NOT NULL AND CASE WHEN regexp_matches(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'wind_speed') > 0 THEN fields[list_position(header, 'wind_speed')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'wind_speed') > 0 THEN fields[list_position(header, 'wind_speed')] END END), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'wind_speed') > 0 THEN fields[list_position(header, 'wind_speed')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'wind_speed') > 0 THEN fields[list_position(header, 'wind_speed')] END END), '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NULL AS INTEGER) + CAST((CASE WHEN CASE WHEN list_position(header, 'pressure') > 0 THEN fields[list_position(header, 'pressure')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'pressure') > 0 THEN fields[list_position(header, 'pressure')] END END) IS NOT NULL AND CASE WHEN regexp_matches(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'pressure') > 0 THEN fields[list_position(header, 'pressure')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'pressure') > 0 THEN fields[list_position(header, 'pressure')] END END), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'pressure') > 0 THEN fields[list_position(header, 'pressure')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'pressure') > 0 THEN fields[list_position(header, 'pressure')] END END), '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NULL AS INTEGER)) AS unparsable_cells
  FROM dl GROUP BY upload_id
)
SELECT h.upload_id, CAST(coalesce(p.data_lines, 0) AS BIGINT) AS data_lines, list_contains(h.header, 'id') AS has_id,
  CAST(len(list_filter(['temperature', 'irradiance', 'humidity', 'panel_age', 'maintenance_count', 'soiling_ratio', 'voltage', 'current', 'module_temperature', 'cloud_coverage', 'wind_speed', 'pressure', 'string_id', 'error_code', 'installation_type'], lambda c: NOT list_contains(h.header, c))) AS INTEGER) AS missing_columns,
  CAST(len(list_filter(list_distinct(h.header), lambda c: NOT list_contains(['id', 'panel_id', 'temperature', 'irradiance', 'humidity', 'panel_age', 'maintenance_count', 'soiling_ratio', 'voltage', 'current', 'module_temperature', 'cloud_coverage', 'wind_speed', 'pressure', 'string_id', 'error_code', 'installation_type'], c))) AS INTEGER) AS extra_columns,
  CAST(coalesce(p.null_cells, 0) AS BIGINT) AS null_cells, CAST(coalesce(p.unparsable_cells, 0) AS BIGINT) AS unparsable_cells
FROM hdr2 h LEFT JOIN per p USING (upload_id)
