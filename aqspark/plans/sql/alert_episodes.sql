-- Dangerous sensor readings at most an hour apart, as one episode each.
WITH kept AS (
  SELECT * FROM iot_readings WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND aqi_value IS NOT NULL AND NOT isnan(aqi_value) AND pm25 BETWEEN 0 AND 500 AND co2_ppm IS NOT NULL AND NOT isnan(co2_ppm) AND co2_ppm BETWEEN 400 AND 2000 AND humidity_pct IS NOT NULL AND NOT isnan(humidity_pct) AND humidity_pct BETWEEN 0 AND 100
  QUALIFY row_number() OVER (PARTITION BY sensor_id, recorded_at ORDER BY reading_id DESC) = 1),
timed AS (
  SELECT sensor_id, pm25, CASE WHEN regexp_full_match(recorded_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(recorded_at, '(Z|[+-]\d{2}:\d{2})$') THEN recorded_at ELSE recorded_at || 'Z' END AS TIMESTAMPTZ) END AS ts,
         coalesce((SELECT min(band_no) FROM aqi_bands WHERE pm25 BETWEEN c_lo AND c_hi), (SELECT max(band_no) FROM aqi_bands)) AS band_no
  FROM kept WHERE sensor_id IS NOT NULL),
dangerous AS (
  SELECT t.*, severity FROM timed t JOIN aqi_bands b ON t.band_no = b.band_no
  WHERE ts IS NOT NULL AND severity IN ('UNHEALTHY', 'VERY UNHEALTHY', 'HAZARDOUS')),
opened AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) > INTERVAL 60 MINUTE, true) AS opens FROM dangerous),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY sensor_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS episode FROM opened)
SELECT sensor_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS readings, max(pm25) AS peak_pm25,
       arg_max(severity, band_no) AS worst_severity
FROM numbered GROUP BY sensor_id, episode
