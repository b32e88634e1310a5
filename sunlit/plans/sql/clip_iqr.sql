-- Training features clipped to their interquartile fences.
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
clean AS (
  SELECT id, received_at, efficiency, coalesce(temperature, 0.0) AS temperature, coalesce(irradiance, 0.0) AS irradiance, coalesce(humidity, 0.0) AS humidity, coalesce(panel_age, 0.0) AS panel_age, coalesce(maintenance_count, 0.0) AS maintenance_count, coalesce(soiling_ratio, 0.0) AS soiling_ratio, coalesce(voltage, 0.0) AS voltage, coalesce(current, 0.0) AS current, coalesce(module_temperature, 0.0) AS module_temperature, coalesce(cloud_coverage, 0.0) AS cloud_coverage, coalesce(wind_speed, 0.0) AS wind_speed, coalesce(pressure, 0.0) AS pressure, coalesce(string_id, '') AS string_id, coalesce(error_code, '') AS error_code, coalesce(installation_type, '') AS installation_type
  FROM corrected WHERE efficiency IS NOT NULL AND NOT isnan(efficiency)
),
derived AS (
  SELECT *, (voltage * current) AS power,
    (module_temperature - temperature) AS temp_differential,
    (CASE WHEN (CASE WHEN irradiance = 0 THEN 0.001 ELSE irradiance END) <> 0 THEN (voltage * current) / (CASE WHEN irradiance = 0 THEN 0.001 ELSE irradiance END) WHEN (voltage * current) > 0 THEN 'inf'::DOUBLE WHEN (voltage * current) < 0 THEN '-inf'::DOUBLE END) AS power_irradiance_ratio,
    soiling_ratio * irradiance AS soiling_impact,
    (CASE WHEN (CASE WHEN panel_age = 0 THEN 0.0001 ELSE panel_age END) <> 0 THEN maintenance_count / (CASE WHEN panel_age = 0 THEN 0.0001 ELSE panel_age END) WHEN maintenance_count > 0 THEN 'inf'::DOUBLE WHEN maintenance_count < 0 THEN '-inf'::DOUBLE END) AS maintenance_frequency,
    panel_age * soiling_ratio AS age_efficiency_factor,
    humidity * temperature AS humidity_temperature_interaction,
    wind_speed * (module_temperature - temperature) AS wind_cooling_effect,
    (CASE WHEN ((CASE WHEN irradiance = 0 THEN 0.001 ELSE irradiance END) * (1.0 + panel_age)) <> 0 THEN (voltage * current) / ((CASE WHEN irradiance = 0 THEN 0.001 ELSE irradiance END) * (1.0 + panel_age)) WHEN (voltage * current) > 0 THEN 'inf'::DOUBLE WHEN (voltage * current) < 0 THEN '-inf'::DOUBLE END) AS performance_efficiency,
    soiling_ratio * panel_age AS soiling_degradation,
    humidity * temperature * cloud_coverage AS environmental_stress,
    (CASE WHEN (module_temperature + 1.0) <> 0 THEN wind_speed / (module_temperature + 1.0) WHEN wind_speed > 0 THEN 'inf'::DOUBLE WHEN wind_speed < 0 THEN '-inf'::DOUBLE END) AS wind_chill_effect,
    (CASE WHEN (CASE WHEN pressure = 0 THEN 1.0 ELSE pressure END) <> 0 THEN (voltage * current) / (CASE WHEN pressure = 0 THEN 1.0 ELSE pressure END) WHEN (voltage * current) > 0 THEN 'inf'::DOUBLE WHEN (voltage * current) < 0 THEN '-inf'::DOUBLE END) AS pressure_normalized_power
  FROM clean
),
ibounds AS (
  SELECT column_name, q0 - 1.5 * (q1 - q0) AS lower, q1 + 1.5 * (q1 - q0) AS upper FROM (SELECT column_name, quantile_cont(v, 0.25) AS q0, quantile_cont(v, 0.75) AS q1 FROM (UNPIVOT (SELECT temperature, irradiance, humidity, panel_age, maintenance_count, soiling_ratio, voltage, current, module_temperature, cloud_coverage, wind_speed, pressure, power, temp_differential, power_irradiance_ratio, soiling_impact, maintenance_frequency, age_efficiency_factor, humidity_temperature_interaction, wind_cooling_effect, performance_efficiency, soiling_degradation, environmental_stress, wind_chill_effect, pressure_normalized_power FROM derived) ON temperature, irradiance, humidity, panel_age, maintenance_count, soiling_ratio, voltage, current, module_temperature, cloud_coverage, wind_speed, pressure, power, temp_differential, power_irradiance_ratio, soiling_impact, maintenance_frequency, age_efficiency_factor, humidity_temperature_interaction, wind_cooling_effect, performance_efficiency, soiling_degradation, environmental_stress, wind_chill_effect, pressure_normalized_power INTO NAME column_name VALUE v) GROUP BY column_name)
),
iclipped AS (
  SELECT id, received_at, CASE WHEN temperature < (SELECT lower FROM ibounds WHERE column_name = 'temperature') THEN (SELECT lower FROM ibounds WHERE column_name = 'temperature') WHEN temperature > (SELECT upper FROM ibounds WHERE column_name = 'temperature') THEN (SELECT upper FROM ibounds WHERE column_name = 'temperature') ELSE temperature END AS temperature,
    CASE WHEN irradiance < (SELECT lower FROM ibounds WHERE column_name = 'irradiance') THEN (SELECT lower FROM ibounds WHERE column_name = 'irradiance') WHEN irradiance > (SELECT upper FROM ibounds WHERE column_name = 'irradiance') THEN (SELECT upper FROM ibounds WHERE column_name = 'irradiance') ELSE irradiance END AS irradiance,
    CASE WHEN humidity < (SELECT lower FROM ibounds WHERE column_name = 'humidity') THEN (SELECT lower FROM ibounds WHERE column_name = 'humidity') WHEN humidity > (SELECT upper FROM ibounds WHERE column_name = 'humidity') THEN (SELECT upper FROM ibounds WHERE column_name = 'humidity') ELSE humidity END AS humidity,
    CASE WHEN panel_age < (SELECT lower FROM ibounds WHERE column_name = 'panel_age') THEN (SELECT lower FROM ibounds WHERE column_name = 'panel_age') WHEN panel_age > (SELECT upper FROM ibounds WHERE column_name = 'panel_age') THEN (SELECT upper FROM ibounds WHERE column_name = 'panel_age') ELSE panel_age END AS panel_age,
    CASE WHEN maintenance_count < (SELECT lower FROM ibounds WHERE column_name = 'maintenance_count') THEN (SELECT lower FROM ibounds WHERE column_name = 'maintenance_count') WHEN maintenance_count > (SELECT upper FROM ibounds WHERE column_name = 'maintenance_count') THEN (SELECT upper FROM ibounds WHERE column_name = 'maintenance_count') ELSE maintenance_count END AS maintenance_count,
    CASE WHEN soiling_ratio < (SELECT lower FROM ibounds WHERE column_name = 'soiling_ratio') THEN (SELECT lower FROM ibounds WHERE column_name = 'soiling_ratio') WHEN soiling_ratio > (SELECT upper FROM ibounds WHERE column_name = 'soiling_ratio') THEN (SELECT upper FROM ibounds WHERE column_name = 'soiling_ratio') ELSE soiling_ratio END AS soiling_ratio,
    CASE WHEN voltage < (SELECT lower FROM ibounds WHERE column_name = 'voltage') THEN (SELECT lower FROM ibounds WHERE column_name = 'voltage') WHEN voltage > (SELECT upper FROM ibounds WHERE column_name = 'voltage') THEN (SELECT upper FROM ibounds WHERE column_name = 'voltage') ELSE voltage END AS voltage,
    CASE WHEN current < (SELECT lower FROM ibounds WHERE column_name = 'current') THEN (SELECT lower FROM ibounds WHERE column_name = 'current') WHEN current > (SELECT upper FROM ibounds WHERE column_name = 'current') THEN (SELECT upper FROM ibounds WHERE column_name = 'current') ELSE current END AS current,
    CASE WHEN module_temperature < (SELECT lower FROM ibounds WHERE column_name = 'module_temperature') THEN (SELECT lower FROM ibounds WHERE column_name = 'module_temperature') WHEN module_temperature > (SELECT upper FROM ibounds WHERE column_name = 'module_temperature') THEN (SELECT upper FROM ibounds WHERE column_name = 'module_temperature') ELSE module_temperature END AS module_temperature,
    CASE WHEN cloud_coverage < (SELECT lower FROM ibounds WHERE column_name = 'cloud_coverage') THEN (SELECT lower FROM ibounds WHERE column_name = 'cloud_coverage') WHEN cloud_coverage > (SELECT upper FROM ibounds WHERE column_name = 'cloud_coverage') THEN (SELECT upper FROM ibounds WHERE column_name = 'cloud_coverage') ELSE cloud_coverage END AS cloud_coverage,
    CASE WHEN wind_speed < (SELECT lower FROM ibounds WHERE column_name = 'wind_speed') THEN (SELECT lower FROM ibounds WHERE column_name = 'wind_speed') WHEN wind_speed > (SELECT upper FROM ibounds WHERE column_name = 'wind_speed') THEN (SELECT upper FROM ibounds WHERE column_name = 'wind_speed') ELSE wind_speed END AS wind_speed,
    CASE WHEN pressure < (SELECT lower FROM ibounds WHERE column_name = 'pressure') THEN (SELECT lower FROM ibounds WHERE column_name = 'pressure') WHEN pressure > (SELECT upper FROM ibounds WHERE column_name = 'pressure') THEN (SELECT upper FROM ibounds WHERE column_name = 'pressure') ELSE pressure END AS pressure,
    CASE WHEN power < (SELECT lower FROM ibounds WHERE column_name = 'power') THEN (SELECT lower FROM ibounds WHERE column_name = 'power') WHEN power > (SELECT upper FROM ibounds WHERE column_name = 'power') THEN (SELECT upper FROM ibounds WHERE column_name = 'power') ELSE power END AS power,
    CASE WHEN temp_differential < (SELECT lower FROM ibounds WHERE column_name = 'temp_differential') THEN (SELECT lower FROM ibounds WHERE column_name = 'temp_differential') WHEN temp_differential > (SELECT upper FROM ibounds WHERE column_name = 'temp_differential') THEN (SELECT upper FROM ibounds WHERE column_name = 'temp_differential') ELSE temp_differential END AS temp_differential,
    CASE WHEN power_irradiance_ratio < (SELECT lower FROM ibounds WHERE column_name = 'power_irradiance_ratio') THEN (SELECT lower FROM ibounds WHERE column_name = 'power_irradiance_ratio') WHEN power_irradiance_ratio > (SELECT upper FROM ibounds WHERE column_name = 'power_irradiance_ratio') THEN (SELECT upper FROM ibounds WHERE column_name = 'power_irradiance_ratio') ELSE power_irradiance_ratio END AS power_irradiance_ratio,
    CASE WHEN soiling_impact < (SELECT lower FROM ibounds WHERE column_name = 'soiling_impact') THEN (SELECT lower FROM ibounds WHERE column_name = 'soiling_impact') WHEN soiling_impact > (SELECT upper FROM ibounds WHERE column_name = 'soiling_impact') THEN (SELECT upper FROM ibounds WHERE column_name = 'soiling_impact') ELSE soiling_impact END AS soiling_impact,
    CASE WHEN maintenance_frequency < (SELECT lower FROM ibounds WHERE column_name = 'maintenance_frequency') THEN (SELECT lower FROM ibounds WHERE column_name = 'maintenance_frequency') WHEN maintenance_frequency > (SELECT upper FROM ibounds WHERE column_name = 'maintenance_frequency') THEN (SELECT upper FROM ibounds WHERE column_name = 'maintenance_frequency') ELSE maintenance_frequency END AS maintenance_frequency,
    CASE WHEN age_efficiency_factor < (SELECT lower FROM ibounds WHERE column_name = 'age_efficiency_factor') THEN (SELECT lower FROM ibounds WHERE column_name = 'age_efficiency_factor') WHEN age_efficiency_factor > (SELECT upper FROM ibounds WHERE column_name = 'age_efficiency_factor') THEN (SELECT upper FROM ibounds WHERE column_name = 'age_efficiency_factor') ELSE age_efficiency_factor END AS age_efficiency_factor,
    CASE WHEN humidity_temperature_interaction < (SELECT lower FROM ibounds WHERE column_name = 'humidity_temperature_interaction') THEN (SELECT lower FROM ibounds WHERE column_name = 'humidity_temperature_interaction') WHEN humidity_temperature_interaction > (SELECT upper FROM ibounds WHERE column_name = 'humidity_temperature_interaction') THEN (SELECT upper FROM ibounds WHERE column_name = 'humidity_temperature_interaction') ELSE humidity_temperature_interaction END AS humidity_temperature_interaction,
    CASE WHEN wind_cooling_effect < (SELECT lower FROM ibounds WHERE column_name = 'wind_cooling_effect') THEN (SELECT lower FROM ibounds WHERE column_name = 'wind_cooling_effect') WHEN wind_cooling_effect > (SELECT upper FROM ibounds WHERE column_name = 'wind_cooling_effect') THEN (SELECT upper FROM ibounds WHERE column_name = 'wind_cooling_effect') ELSE wind_cooling_effect END AS wind_cooling_effect,
    CASE WHEN performance_efficiency < (SELECT lower FROM ibounds WHERE column_name = 'performance_efficiency') THEN (SELECT lower FROM ibounds WHERE column_name = 'performance_efficiency') WHEN performance_efficiency > (SELECT upper FROM ibounds WHERE column_name = 'performance_efficiency') THEN (SELECT upper FROM ibounds WHERE column_name = 'performance_efficiency') ELSE performance_efficiency END AS performance_efficiency,
    CASE WHEN soiling_degradation < (SELECT lower FROM ibounds WHERE column_name = 'soiling_degradation') THEN (SELECT lower FROM ibounds WHERE column_name = 'soiling_degradation') WHEN soiling_degradation > (SELECT upper FROM ibounds WHERE column_name = 'soiling_degradation') THEN (SELECT upper FROM ibounds WHERE column_name = 'soiling_degradation') ELSE soiling_degradation END AS soiling_degradation,
    CASE WHEN environmental_stress < (SELECT lower FROM ibounds WHERE column_name = 'environmental_stress') THEN (SELECT lower FROM ibounds WHERE column_name = 'environmental_stress') WHEN environmental_stress > (SELECT upper FROM ibounds WHERE column_name = 'environmental_stress') THEN (SELECT upper FROM ibounds WHERE column_name = 'environmental_stress') ELSE environmental_stress END AS environmental_stress,
    CASE WHEN wind_chill_effect < (SELECT lower FROM ibounds WHERE column_name = 'wind_chill_effect') THEN (SELECT lower FROM ibounds WHERE column_name = 'wind_chill_effect') WHEN wind_chill_effect > (SELECT upper FROM ibounds WHERE column_name = 'wind_chill_effect') THEN (SELECT upper FROM ibounds WHERE column_name = 'wind_chill_effect') ELSE wind_chill_effect END AS wind_chill_effect,
    CASE WHEN pressure_normalized_power < (SELECT lower FROM ibounds WHERE column_name = 'pressure_normalized_power') THEN (SELECT lower FROM ibounds WHERE column_name = 'pressure_normalized_power') WHEN pressure_normalized_power > (SELECT upper FROM ibounds WHERE column_name = 'pressure_normalized_power') THEN (SELECT upper FROM ibounds WHERE column_name = 'pressure_normalized_power') ELSE pressure_normalized_power END AS pressure_normalized_power FROM derived
)
SELECT * FROM iclipped
