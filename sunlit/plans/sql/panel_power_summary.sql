-- Per-panel count, mean and max power and measurement time range.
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
negall AS (
  SELECT coalesce(quantile_cont(voltage, 0.5), 0) AS m_voltage, coalesce(quantile_cont(current, 0.5), 0) AS m_current FROM parsed
),
pw AS (
  SELECT string_id, panel_id, read_at, v * c AS power, (CASE WHEN (CASE WHEN irr = 0 THEN 0.001 ELSE irr END) <> 0 THEN v * c / (CASE WHEN irr = 0 THEN 0.001 ELSE irr END) WHEN v * c > 0 THEN 'inf'::DOUBLE WHEN v * c < 0 THEN '-inf'::DOUBLE END) AS ratio FROM (
    SELECT string_id, panel_id, read_at,
      coalesce(CASE WHEN voltage < 0 THEN (SELECT m_voltage FROM negall) ELSE voltage END, 0.0) AS v,
      coalesce(CASE WHEN current < 0 THEN (SELECT m_current FROM negall) ELSE current END, 0.0) AS c,
      coalesce(CASE WHEN irradiance < 20.0 THEN 20.0 WHEN irradiance > 1300.0 THEN 1300.0 ELSE irradiance END, 0.0) AS irr
    FROM parsed))

SELECT panel_id, count(*) AS readings, avg(power) AS mean_power, max(power) AS max_power, min(read_at) AS first_read_at, max(read_at) AS last_read_at FROM pw GROUP BY panel_id
