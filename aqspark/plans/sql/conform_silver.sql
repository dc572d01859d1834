-- Station rows projected onto the cleaned-layer columns.
SELECT raw_id, 'openaq_v3' AS source, city, CAST(NULL AS VARCHAR) AS sensor_id, CAST(NULL AS DOUBLE) AS pm25,
  CAST(NULL AS DOUBLE) AS pm10, CAST(NULL AS DOUBLE) AS co2_ppm, CAST(NULL AS DOUBLE) AS aqi_value,
  CAST(NULL AS VARCHAR) AS aqi_category, CAST(NULL AS VARCHAR) AS health_risk, latitude, longitude,
  CASE WHEN regexp_full_match(recorded_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(recorded_at, '(Z|[+-]\d{2}:\d{2})$') THEN recorded_at ELSE recorded_at || 'Z' END AS TIMESTAMPTZ) END AS recorded_at
FROM openaq_raw
