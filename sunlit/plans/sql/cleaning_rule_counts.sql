-- Cells changed per column and cleaning rule over the deduplicated readings.
WITH parsedf AS (
  SELECT id, panel_id, read_at, received_at,
    CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
    CASE WHEN isnan(irradiance) THEN NULL ELSE irradiance END AS irradiance,
    CASE WHEN regexp_matches(regexp_replace(humidity, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(humidity, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS humidity,
    CASE WHEN isnan(panel_age) THEN NULL ELSE panel_age END AS panel_age,
    CASE WHEN isnan(maintenance_count) THEN NULL ELSE maintenance_count END AS maintenance_count,
    CASE WHEN isnan(soiling_ratio) THEN NULL ELSE soiling_ratio END AS soiling_ratio,
    CASE WHEN isnan(voltage) THEN NULL ELSE voltage END AS voltage,
    CASE WHEN isnan(current) THEN NULL ELSE current END AS current,
    CASE WHEN isnan(module_temperature) THEN NULL ELSE module_temperature END AS module_temperature,
    CASE WHEN isnan(cloud_coverage) THEN NULL ELSE cloud_coverage END AS cloud_coverage,
    CASE WHEN regexp_matches(regexp_replace(wind_speed, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(wind_speed, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS wind_speed,
    CASE WHEN regexp_matches(regexp_replace(pressure, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(pressure, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS pressure,
    string_id, error_code, installation_type, efficiency,
    CAST(coalesce(isnan(temperature), false) AS INTEGER) AS n_temperature,
    CAST(coalesce(isnan(irradiance), false) AS INTEGER) AS n_irradiance,
    CAST(humidity IS NOT NULL AND NOT coalesce(regexp_matches(regexp_replace(humidity, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'), false) AS INTEGER) AS u_humidity,
    CAST(coalesce(isnan(panel_age), false) AS INTEGER) AS n_panel_age,
    CAST(coalesce(isnan(maintenance_count), false) AS INTEGER) AS n_maintenance_count,
    CAST(coalesce(isnan(soiling_ratio), false) AS INTEGER) AS n_soiling_ratio,
    CAST(coalesce(isnan(voltage), false) AS INTEGER) AS n_voltage,
    CAST(coalesce(isnan(current), false) AS INTEGER) AS n_current,
    CAST(coalesce(isnan(module_temperature), false) AS INTEGER) AS n_module_temperature,
    CAST(coalesce(isnan(cloud_coverage), false) AS INTEGER) AS n_cloud_coverage,
    CAST(wind_speed IS NOT NULL AND NOT coalesce(regexp_matches(regexp_replace(wind_speed, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'), false) AS INTEGER) AS u_wind_speed,
    CAST(pressure IS NOT NULL AND NOT coalesce(regexp_matches(regexp_replace(pressure, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'), false) AS INTEGER) AS u_pressure
  FROM readings
),
dedupf AS (
  SELECT id, panel_id, read_at, min(received_at) AS received_at, temperature, irradiance, humidity, panel_age, maintenance_count, soiling_ratio, voltage, current, module_temperature, cloud_coverage, wind_speed, pressure, string_id, error_code, installation_type, efficiency, arg_min(n_temperature, received_at) AS n_temperature, arg_min(n_irradiance, received_at) AS n_irradiance, arg_min(u_humidity, received_at) AS u_humidity, arg_min(n_panel_age, received_at) AS n_panel_age, arg_min(n_maintenance_count, received_at) AS n_maintenance_count, arg_min(n_soiling_ratio, received_at) AS n_soiling_ratio, arg_min(n_voltage, received_at) AS n_voltage, arg_min(n_current, received_at) AS n_current, arg_min(n_module_temperature, received_at) AS n_module_temperature, arg_min(n_cloud_coverage, received_at) AS n_cloud_coverage, arg_min(u_wind_speed, received_at) AS u_wind_speed, arg_min(u_pressure, received_at) AS u_pressure
  FROM parsedf GROUP BY id, panel_id, read_at, temperature, irradiance, humidity, panel_age, maintenance_count, soiling_ratio, voltage, current, module_temperature, cloud_coverage, wind_speed, pressure, string_id, error_code, installation_type, efficiency
)
SELECT column_name, rule, CAST(cells AS BIGINT) AS cells FROM (
  SELECT 'temperature', 'nan', sum(n_temperature) FROM dedupf
  UNION ALL SELECT 'temperature', 'filled', count(*) FILTER (WHERE temperature IS NULL) FROM dedupf
  UNION ALL SELECT 'irradiance', 'nan', sum(n_irradiance) FROM dedupf
  UNION ALL SELECT 'irradiance', 'clamped_low', count(*) FILTER (WHERE irradiance < 20) FROM dedupf
  UNION ALL SELECT 'irradiance', 'clamped_high', count(*) FILTER (WHERE irradiance > 1300) FROM dedupf
  UNION ALL SELECT 'irradiance', 'filled', count(*) FILTER (WHERE irradiance IS NULL) FROM dedupf
  UNION ALL SELECT 'humidity' AS column_name, 'unparsable' AS rule, sum(u_humidity) AS cells FROM dedupf
  UNION ALL SELECT 'humidity', 'clamped_low', count(*) FILTER (WHERE humidity < 0) FROM dedupf
  UNION ALL SELECT 'humidity', 'clamped_high', count(*) FILTER (WHERE humidity > 100) FROM dedupf
  UNION ALL SELECT 'humidity', 'filled', count(*) FILTER (WHERE humidity IS NULL) FROM dedupf
  UNION ALL SELECT 'panel_age', 'nan', sum(n_panel_age) FROM dedupf
  UNION ALL SELECT 'panel_age', 'clamped_low', count(*) FILTER (WHERE panel_age < 0) FROM dedupf
  UNION ALL SELECT 'panel_age', 'clamped_high', count(*) FILTER (WHERE panel_age > 30) FROM dedupf
  UNION ALL SELECT 'panel_age', 'filled', count(*) FILTER (WHERE panel_age IS NULL) FROM dedupf
  UNION ALL SELECT 'maintenance_count', 'nan', sum(n_maintenance_count) FROM dedupf
  UNION ALL SELECT 'maintenance_count', 'clamped_low', count(*) FILTER (WHERE maintenance_count < 0) FROM dedupf
  UNION ALL SELECT 'maintenance_count', 'filled', count(*) FILTER (WHERE maintenance_count IS NULL) FROM dedupf
  UNION ALL SELECT 'soiling_ratio', 'nan', sum(n_soiling_ratio) FROM dedupf
  UNION ALL SELECT 'soiling_ratio', 'filled', count(*) FILTER (WHERE soiling_ratio IS NULL) FROM dedupf
  UNION ALL SELECT 'voltage', 'nan', sum(n_voltage) FROM dedupf
  UNION ALL SELECT 'voltage', 'negative_replaced', count(*) FILTER (WHERE voltage < 0) FROM dedupf
  UNION ALL SELECT 'voltage', 'filled', count(*) FILTER (WHERE voltage IS NULL) FROM dedupf
  UNION ALL SELECT 'current', 'nan', sum(n_current) FROM dedupf
  UNION ALL SELECT 'current', 'negative_replaced', count(*) FILTER (WHERE current < 0) FROM dedupf
  UNION ALL SELECT 'current', 'filled', count(*) FILTER (WHERE current IS NULL) FROM dedupf
  UNION ALL SELECT 'module_temperature', 'nan', sum(n_module_temperature) FROM dedupf
  UNION ALL SELECT 'module_temperature', 'filled', count(*) FILTER (WHERE module_temperature IS NULL) FROM dedupf
  UNION ALL SELECT 'cloud_coverage', 'nan', sum(n_cloud_coverage) FROM dedupf
  UNION ALL SELECT 'cloud_coverage', 'filled', count(*) FILTER (WHERE cloud_coverage IS NULL) FROM dedupf
  UNION ALL SELECT 'wind_speed' AS column_name, 'unparsable' AS rule, sum(u_wind_speed) AS cells FROM dedupf
  UNION ALL SELECT 'wind_speed', 'filled', count(*) FILTER (WHERE wind_speed IS NULL) FROM dedupf
  UNION ALL SELECT 'pressure' AS column_name, 'unparsable' AS rule, sum(u_pressure) AS cells FROM dedupf
  UNION ALL SELECT 'pressure', 'filled', count(*) FILTER (WHERE pressure IS NULL) FROM dedupf
  UNION ALL SELECT 'string_id', 'filled', count(*) FILTER (WHERE string_id IS NULL) FROM dedupf
  UNION ALL SELECT 'error_code', 'filled', count(*) FILTER (WHERE error_code IS NULL) FROM dedupf
  UNION ALL SELECT 'installation_type', 'filled', count(*) FILTER (WHERE installation_type IS NULL) FROM dedupf
) t(column_name, rule, cells) WHERE cells > 0
