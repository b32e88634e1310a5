-- Per gateway and arrival hour: events, invalid payloads, distinct readings.
WITH rec AS (
  SELECT event_id, arrived_at, gateway, payload,
    -- NaN and Infinity outside texts are no JSON, though DuckDB reads them.
    CASE WHEN json_valid(payload) AND NOT regexp_matches(regexp_replace(payload, '"(\\.|[^"\\])*"', '', 'g'), '(?i)nan|inf')
      THEN json_type(payload) = 'OBJECT' ELSE false END AS valid
  FROM record_events
)
SELECT gateway, date_trunc('hour', arrived_at) AS window_start, count(*) AS events,
  count(*) FILTER (WHERE NOT valid) AS invalid,
  count(DISTINCT CASE WHEN valid THEN TRY_CAST(json_extract(payload, '$.reading_id') AS BIGINT) END) AS distinct_readings
FROM rec GROUP BY ALL
