-- Per panel: dominant string and mount type, and disagreeing readings.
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
c_string_id AS (
  SELECT panel_id, string_id AS v, count(*) AS n FROM dedup WHERE string_id IS NOT NULL GROUP BY ALL
),
b_string_id AS (
  SELECT panel_id, arg_min(v, (-n, v COLLATE "C")) AS dom, sum(n) - max(n) AS mis FROM c_string_id GROUP BY panel_id
),
c_installation_type AS (
  SELECT panel_id, installation_type AS v, count(*) AS n FROM dedup WHERE installation_type IS NOT NULL GROUP BY ALL
),
b_installation_type AS (
  SELECT panel_id, arg_min(v, (-n, v COLLATE "C")) AS dom, sum(n) - max(n) AS mis FROM c_installation_type GROUP BY panel_id
)
SELECT r.panel_id, r.readings, s.dom AS dominant_string_id, CAST(coalesce(s.mis, 0) AS BIGINT) AS string_id_mismatches,
  i.dom AS dominant_installation_type, CAST(coalesce(i.mis, 0) AS BIGINT) AS installation_type_mismatches
FROM (SELECT panel_id, count(*) AS readings FROM dedup GROUP BY panel_id) r
LEFT JOIN b_string_id s ON r.panel_id IS NOT DISTINCT FROM s.panel_id
LEFT JOIN b_installation_type i ON r.panel_id IS NOT DISTINCT FROM i.panel_id
