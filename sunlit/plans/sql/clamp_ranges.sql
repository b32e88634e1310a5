-- Deduplicated readings with four measurements clamped to physical ranges.
WITH parsed AS (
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
    string_id, error_code, installation_type, efficiency
  FROM readings
),
dedup AS (
  SELECT id, panel_id, read_at, min(received_at) AS received_at, temperature, irradiance, humidity, panel_age, maintenance_count, soiling_ratio, voltage, current, module_temperature, cloud_coverage, wind_speed, pressure, string_id, error_code, installation_type, efficiency
  FROM parsed
  GROUP BY ALL
)
SELECT id, received_at, CASE WHEN irradiance < 20.0 THEN 20.0 WHEN irradiance > 1300.0 THEN 1300.0 ELSE irradiance END AS irradiance, CASE WHEN humidity < 0.0 THEN 0.0 WHEN humidity > 100.0 THEN 100.0 ELSE humidity END AS humidity, CASE WHEN panel_age < 0.0 THEN 0.0 WHEN panel_age > 30.0 THEN 30.0 ELSE panel_age END AS panel_age, CASE WHEN maintenance_count < 0.0 THEN 0.0 ELSE maintenance_count END AS maintenance_count FROM dedup
