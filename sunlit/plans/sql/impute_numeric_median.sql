-- Cleaned measurements with missing values filled with the column median.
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
),
negmed AS (
  SELECT coalesce(quantile_cont(voltage, 0.5), 0) AS m_voltage, coalesce(quantile_cont(current, 0.5), 0) AS m_current FROM dedup
),
corrected AS (
  SELECT id, panel_id, read_at, received_at, temperature, CASE WHEN irradiance < 20.0 THEN 20.0 WHEN irradiance > 1300.0 THEN 1300.0 ELSE irradiance END AS irradiance, CASE WHEN humidity < 0.0 THEN 0.0 WHEN humidity > 100.0 THEN 100.0 ELSE humidity END AS humidity, CASE WHEN panel_age < 0.0 THEN 0.0 WHEN panel_age > 30.0 THEN 30.0 ELSE panel_age END AS panel_age, CASE WHEN maintenance_count < 0.0 THEN 0.0 ELSE maintenance_count END AS maintenance_count, soiling_ratio, CASE WHEN voltage < 0 THEN (SELECT m_voltage FROM negmed) ELSE voltage END AS voltage, CASE WHEN current < 0 THEN (SELECT m_current FROM negmed) ELSE current END AS current, module_temperature, cloud_coverage, wind_speed, pressure, string_id, error_code, installation_type, efficiency
  FROM dedup
),
meds AS (
  SELECT coalesce(quantile_cont(temperature, 0.5), 0.0) AS m_temperature, coalesce(quantile_cont(irradiance, 0.5), 0.0) AS m_irradiance, coalesce(quantile_cont(humidity, 0.5), 0.0) AS m_humidity, coalesce(quantile_cont(panel_age, 0.5), 0.0) AS m_panel_age, coalesce(quantile_cont(maintenance_count, 0.5), 0.0) AS m_maintenance_count, coalesce(quantile_cont(soiling_ratio, 0.5), 0.0) AS m_soiling_ratio, coalesce(quantile_cont(voltage, 0.5), 0.0) AS m_voltage, coalesce(quantile_cont(current, 0.5), 0.0) AS m_current, coalesce(quantile_cont(module_temperature, 0.5), 0.0) AS m_module_temperature, coalesce(quantile_cont(cloud_coverage, 0.5), 0.0) AS m_cloud_coverage, coalesce(quantile_cont(wind_speed, 0.5), 0.0) AS m_wind_speed, coalesce(quantile_cont(pressure, 0.5), 0.0) AS m_pressure FROM corrected
)
SELECT id, received_at, coalesce(temperature, (SELECT m_temperature FROM meds)) AS temperature, coalesce(irradiance, (SELECT m_irradiance FROM meds)) AS irradiance, coalesce(humidity, (SELECT m_humidity FROM meds)) AS humidity, coalesce(panel_age, (SELECT m_panel_age FROM meds)) AS panel_age, coalesce(maintenance_count, (SELECT m_maintenance_count FROM meds)) AS maintenance_count, coalesce(soiling_ratio, (SELECT m_soiling_ratio FROM meds)) AS soiling_ratio, coalesce(voltage, (SELECT m_voltage FROM meds)) AS voltage, coalesce(current, (SELECT m_current FROM meds)) AS current, coalesce(module_temperature, (SELECT m_module_temperature FROM meds)) AS module_temperature, coalesce(cloud_coverage, (SELECT m_cloud_coverage FROM meds)) AS cloud_coverage, coalesce(wind_speed, (SELECT m_wind_speed FROM meds)) AS wind_speed, coalesce(pressure, (SELECT m_pressure FROM meds)) AS pressure FROM corrected
