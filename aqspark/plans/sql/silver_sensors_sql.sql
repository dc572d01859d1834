-- SQL-variant cleaned sensor rows: newest ingest per (sensor, instant), labels by upper bounds.
WITH v AS (SELECT *, CASE WHEN regexp_full_match(recorded_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(recorded_at, '(Z|[+-]\d{2}:\d{2})$') THEN recorded_at ELSE recorded_at || 'Z' END AS TIMESTAMPTZ) END AS ts FROM iot_readings WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND aqi_value IS NOT NULL AND NOT isnan(aqi_value) AND pm25 BETWEEN 0 AND 500 AND co2_ppm IS NOT NULL AND NOT isnan(co2_ppm) AND co2_ppm BETWEEN 400 AND 2000 AND humidity_pct IS NOT NULL AND NOT isnan(humidity_pct) AND humidity_pct BETWEEN 0 AND 100),
k AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY sensor_id, ts ORDER BY ingested_at DESC NULLS LAST, reading_id DESC) = 1)
SELECT reading_id, 'iot_simulator' AS source, city, sensor_id, pm25, pm10, co2_ppm, aqi_value,
       CASE WHEN pm25 <= 12.0 THEN 'Good' WHEN pm25 <= 35.4 THEN 'Moderate' WHEN pm25 <= 55.4 THEN 'Unhealthy for Sensitive' WHEN pm25 <= 150.4 THEN 'Unhealthy' WHEN pm25 <= 250.4 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS aqi_category, CASE WHEN pm25 <= 35.4 THEN 'LOW' WHEN pm25 <= 55.4 THEN 'MEDIUM' WHEN pm25 <= 250.4 THEN 'HIGH' ELSE 'CRITICAL' END AS health_risk,
       CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude, ts AS recorded_at
FROM k
