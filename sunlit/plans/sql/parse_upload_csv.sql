-- Typed readings parsed from uploaded CSV lines.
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
)
SELECT upload_id, line_no, TRY_CAST(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'id') > 0 THEN fields[list_position(header, 'id')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'id') > 0 THEN fields[list_position(header, 'id')] END END), '^\s+|\s+$', '', 'g') AS BIGINT) AS id, (CASE WHEN CASE WHEN list_position(header, 'panel_id') > 0 THEN fields[list_position(header, 'panel_id')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'panel_id') > 0 THEN fields[list_position(header, 'panel_id')] END END) AS panel_id,
  CASE WHEN regexp_matches(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'temperature') > 0 THEN fields[list_position(header, 'temperature')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'temperature') > 0 THEN fields[list_position(header, 'temperature')] END END), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'temperature') > 0 THEN fields[list_position(header, 'temperature')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'temperature') > 0 THEN fields[list_position(header, 'temperature')] END END), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS temperature,
  CASE WHEN regexp_matches(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'irradiance') > 0 THEN fields[list_position(header, 'irradiance')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'irradiance') > 0 THEN fields[list_position(header, 'irradiance')] END END), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'irradiance') > 0 THEN fields[list_position(header, 'irradiance')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'irradiance') > 0 THEN fields[list_position(header, 'irradiance')] END END), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS irradiance,
  CASE WHEN regexp_matches(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'humidity') > 0 THEN fields[list_position(header, 'humidity')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'humidity') > 0 THEN fields[list_position(header, 'humidity')] END END), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'humidity') > 0 THEN fields[list_position(header, 'humidity')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'humidity') > 0 THEN fields[list_position(header, 'humidity')] END END), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS humidity,
  CASE WHEN regexp_matches(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'panel_age') > 0 THEN fields[list_position(header, 'panel_age')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'panel_age') > 0 THEN fields[list_position(header, 'panel_age')] END END), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'panel_age') > 0 THEN fields[list_position(header, 'panel_age')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'panel_age') > 0 THEN fields[list_position(header, 'panel_age')] END END), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS panel_age,
  CASE WHEN regexp_matches(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'maintenance_count') > 0 THEN fields[list_position(header, 'maintenance_count')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'maintenance_count') > 0 THEN fields[list_position(header, 'maintenance_count')] END END), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'maintenance_count') > 0 THEN fields[list_position(header, 'maintenance_count')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'maintenance_count') > 0 THEN fields[list_position(header, 'maintenance_count')] END END), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS maintenance_count,
  CASE WHEN regexp_matches(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'soiling_ratio') > 0 THEN fields[list_position(header, 'soiling_ratio')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'soiling_ratio') > 0 THEN fields[list_position(header, 'soiling_ratio')] END END), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'soiling_ratio') > 0 THEN fields[list_position(header, 'soiling_ratio')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'soiling_ratio') > 0 THEN fields[list_position(header, 'soiling_ratio')] END END), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS soiling_ratio,
  CASE WHEN regexp_matches(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'voltage') > 0 THEN fields[list_position(header, 'voltage')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'voltage') > 0 THEN fields[list_position(header, 'voltage')] END END), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'voltage') > 0 THEN fields[list_position(header, 'voltage')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'voltage') > 0 THEN fields[list_position(header, 'voltage')] END END), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS voltage,
  CASE WHEN regexp_matches(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'current') > 0 THEN fields[list_position(header, 'current')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'current') > 0 THEN fields[list_position(header, 'current')] END END), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'current') > 0 THEN fields[list_position(header, 'current')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'current') > 0 THEN fields[list_position(header, 'current')] END END), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS current,
  CASE WHEN regexp_matches(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'module_temperature') > 0 THEN fields[list_position(header, 'module_temperature')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'module_temperature') > 0 THEN fields[list_position(header, 'module_temperature')] END END), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'module_temperature') > 0 THEN fields[list_position(header, 'module_temperature')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'module_temperature') > 0 THEN fields[list_position(header, 'module_temperature')] END END), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS module_temperature,
  CASE WHEN regexp_matches(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'cloud_coverage') > 0 THEN fields[list_position(header, 'cloud_coverage')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'cloud_coverage') > 0 THEN fields[list_position(header, 'cloud_coverage')] END END), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'cloud_coverage') > 0 THEN fields[list_position(header, 'cloud_coverage')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'cloud_coverage') > 0 THEN fields[list_position(header, 'cloud_coverage')] END END), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS cloud_coverage,
  CASE WHEN regexp_matches(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'wind_speed') > 0 THEN fields[list_position(header, 'wind_speed')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'wind_speed') > 0 THEN fields[list_position(header, 'wind_speed')] END END), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'wind_speed') > 0 THEN fields[list_position(header, 'wind_speed')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'wind_speed') > 0 THEN fields[list_position(header, 'wind_speed')] END END), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS wind_speed,
  CASE WHEN regexp_matches(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'pressure') > 0 THEN fields[list_position(header, 'pressure')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'pressure') > 0 THEN fields[list_position(header, 'pressure')] END END), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace((CASE WHEN CASE WHEN list_position(header, 'pressure') > 0 THEN fields[list_position(header, 'pressure')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'pressure') > 0 THEN fields[list_position(header, 'pressure')] END END), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS pressure,
  (CASE WHEN CASE WHEN list_position(header, 'string_id') > 0 THEN fields[list_position(header, 'string_id')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'string_id') > 0 THEN fields[list_position(header, 'string_id')] END END) AS string_id,
  (CASE WHEN CASE WHEN list_position(header, 'error_code') > 0 THEN fields[list_position(header, 'error_code')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'error_code') > 0 THEN fields[list_position(header, 'error_code')] END END) AS error_code,
  (CASE WHEN CASE WHEN list_position(header, 'installation_type') > 0 THEN fields[list_position(header, 'installation_type')] END IN ('', 'NA', 'null', 'None', 'NaN') THEN NULL ELSE CASE WHEN list_position(header, 'installation_type') > 0 THEN fields[list_position(header, 'installation_type')] END END) AS installation_type
FROM dl
