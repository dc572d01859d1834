-- Per sensor: delivered readings by outcome (incomplete, out of range, superseded, accepted).
WITH f AS (
  SELECT sensor_id, recorded_at, reading_id,
    pm25 IS NOT NULL AND NOT isnan(pm25) AND aqi_value IS NOT NULL AND NOT isnan(aqi_value) AS complete,
    pm25 IS NOT NULL AND NOT isnan(pm25) AND aqi_value IS NOT NULL AND NOT isnan(aqi_value)
      AND pm25 BETWEEN 0 AND 500 AND co2_ppm IS NOT NULL AND NOT isnan(co2_ppm) AND co2_ppm BETWEEN 400 AND 2000
      AND humidity_pct IS NOT NULL AND NOT isnan(humidity_pct) AND humidity_pct BETWEEN 0 AND 100 AS valid
  FROM iot_readings),
r AS (SELECT *, row_number() OVER (PARTITION BY valid, sensor_id, recorded_at ORDER BY reading_id DESC) AS rank FROM f)
SELECT sensor_id, count(*) AS delivered,
  count(*) FILTER (WHERE NOT complete) AS incomplete,
  count(*) FILTER (WHERE complete AND NOT valid) AS out_of_range,
  count(*) FILTER (WHERE valid AND rank > 1) AS superseded,
  count(*) FILTER (WHERE valid AND rank = 1) AS accepted,
  count(*) FILTER (WHERE valid AND rank = 1 AND (CASE WHEN regexp_full_match(recorded_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(recorded_at, '(Z|[+-]\d{2}:\d{2})$') THEN recorded_at ELSE recorded_at || 'Z' END AS TIMESTAMPTZ) END) IS NULL) AS unparsed_times
FROM r GROUP BY sensor_id
