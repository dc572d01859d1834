-- Daily sensor readings and mean index per city, as known when the day ended and as known now.
WITH v AS (
  SELECT reading_id, sensor_id, city, aqi_value, ingested_at, recorded_at, CAST(timezone('UTC', CASE WHEN regexp_full_match(recorded_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(recorded_at, '(Z|[+-]\d{2}:\d{2})$') THEN recorded_at ELSE recorded_at || 'Z' END AS TIMESTAMPTZ) END) AS DATE) AS day
  FROM iot_readings WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND aqi_value IS NOT NULL AND NOT isnan(aqi_value) AND pm25 BETWEEN 0 AND 500 AND co2_ppm IS NOT NULL AND NOT isnan(co2_ppm) AND co2_ppm BETWEEN 400 AND 2000 AND humidity_pct IS NOT NULL AND NOT isnan(humidity_pct) AND humidity_pct BETWEEN 0 AND 100),
p AS (
  SELECT * FROM v WHERE timezone('UTC', ingested_at) < day + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY sensor_id, recorded_at ORDER BY reading_id DESC) = 1),
c AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY sensor_id, recorded_at ORDER BY reading_id DESC) = 1),
pd AS (SELECT city, day, count(*) AS n, avg(TRY_CAST(CAST(aqi_value AS VARCHAR) AS DECIMAL(38, 18))) AS m FROM p WHERE city IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
cd AS (SELECT city, day, count(*) AS n, avg(TRY_CAST(CAST(aqi_value AS VARCHAR) AS DECIMAL(38, 18))) AS m FROM c WHERE city IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
SELECT coalesce(pd.city, cd.city) AS city, coalesce(pd.day, cd.day) AS report_date, coalesce(pd.n, 0) AS published_readings,
       coalesce(cd.n, 0) AS current_readings, pd.m AS published_aqi, cd.m AS current_aqi
FROM pd FULL JOIN cd ON pd.city = cd.city AND pd.day = cd.day
