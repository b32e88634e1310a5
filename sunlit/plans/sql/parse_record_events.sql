-- Typed readings from every valid posted JSON record.
WITH rec AS (
  SELECT event_id, arrived_at, gateway, payload,
    -- NaN and Infinity outside texts are no JSON, though DuckDB reads them.
    CASE WHEN json_valid(payload) AND NOT regexp_matches(regexp_replace(payload, '"(\\.|[^"\\])*"', '', 'g'), '(?i)nan|inf')
      THEN json_type(payload) = 'OBJECT' ELSE false END AS valid
  FROM record_events
)
SELECT event_id, arrived_at, TRY_CAST(json_extract(payload, '$.reading_id') AS BIGINT) AS reading_id,
  json_extract_string(payload, '$.panel_id') AS panel_id,
  TRY_CAST(json_extract_string(payload, '$.measured_at') AS TIMESTAMPTZ) AS measured_at,
  CASE WHEN regexp_matches(regexp_replace(json_extract_string(payload, '$.temperature'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(json_extract_string(payload, '$.temperature'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS temperature,
  CASE WHEN regexp_matches(regexp_replace(json_extract_string(payload, '$.irradiance'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(json_extract_string(payload, '$.irradiance'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS irradiance,
  CASE WHEN regexp_matches(regexp_replace(json_extract_string(payload, '$.humidity'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(json_extract_string(payload, '$.humidity'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS humidity,
  CASE WHEN regexp_matches(regexp_replace(json_extract_string(payload, '$.panel_age'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(json_extract_string(payload, '$.panel_age'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS panel_age,
  CASE WHEN regexp_matches(regexp_replace(json_extract_string(payload, '$.maintenance_count'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(json_extract_string(payload, '$.maintenance_count'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS maintenance_count,
  CASE WHEN regexp_matches(regexp_replace(json_extract_string(payload, '$.soiling_ratio'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(json_extract_string(payload, '$.soiling_ratio'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS soiling_ratio,
  CASE WHEN regexp_matches(regexp_replace(json_extract_string(payload, '$.voltage'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(json_extract_string(payload, '$.voltage'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS voltage,
  CASE WHEN regexp_matches(regexp_replace(json_extract_string(payload, '$.current'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(json_extract_string(payload, '$.current'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS current,
  CASE WHEN regexp_matches(regexp_replace(json_extract_string(payload, '$.module_temperature'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(json_extract_string(payload, '$.module_temperature'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS module_temperature,
  CASE WHEN regexp_matches(regexp_replace(json_extract_string(payload, '$.cloud_coverage'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(json_extract_string(payload, '$.cloud_coverage'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS cloud_coverage,
  CASE WHEN regexp_matches(regexp_replace(json_extract_string(payload, '$.wind_speed'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(json_extract_string(payload, '$.wind_speed'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS wind_speed,
  CASE WHEN regexp_matches(regexp_replace(json_extract_string(payload, '$.pressure'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(json_extract_string(payload, '$.pressure'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS pressure,
  json_extract_string(payload, '$.string_id') AS string_id,
  json_extract_string(payload, '$.error_code') AS error_code,
  json_extract_string(payload, '$.installation_type') AS installation_type
FROM rec WHERE valid
