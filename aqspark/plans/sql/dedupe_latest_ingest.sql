-- Valid sensor readings, newest ingest per (sensor, parsed instant).
WITH v AS (SELECT reading_id, sensor_id, CASE WHEN regexp_full_match(recorded_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(recorded_at, '(Z|[+-]\d{2}:\d{2})$') THEN recorded_at ELSE recorded_at || 'Z' END AS TIMESTAMPTZ) END AS ts, ingested_at FROM iot_readings WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND aqi_value IS NOT NULL AND NOT isnan(aqi_value) AND pm25 BETWEEN 0 AND 500 AND co2_ppm IS NOT NULL AND NOT isnan(co2_ppm) AND co2_ppm BETWEEN 400 AND 2000 AND humidity_pct IS NOT NULL AND NOT isnan(humidity_pct) AND humidity_pct BETWEEN 0 AND 100)
SELECT reading_id, sensor_id, ts AS recorded_at, ingested_at FROM v
QUALIFY row_number() OVER (PARTITION BY sensor_id, ts ORDER BY ingested_at DESC NULLS LAST, reading_id DESC) = 1
